"""Result storage: the shared checkpoint directory and per-job workspaces."""

import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# CSV with a header, in which quoted fields may span lines and a quote is escaped only by doubling it.
CSV_DIALECT = {
    "header": True,
    "multiLine": True,
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}

log = logging.getLogger(__name__)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="presslens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(df: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss.

    With ``free_shuffles``, upstream shuffle files are removed immediately instead of at a later garbage collection.
    """
    get_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if free_shuffles:
        # Spark only cleans up dependencies it has already resolved; toDebugString() forces that resolution.
        df.rdd.toDebugString()
        df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, resolved against Spark's default file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


@dataclass(frozen=True)
class Workspace:
    """A directory of named tables.

    Writes only ever overwrite tables that presslens created. When ``resuming`` is set, Parquet tables
    completed by an earlier run are reused instead of overwritten.
    """

    spark: SparkSession
    root: str
    resuming: bool = False

    @classmethod
    def fresh(cls, spark: SparkSession, job_name: str) -> "Workspace":
        """Create a unique workspace for one job run under the checkpoint directory."""
        root = f"{get_checkpoint_dir(spark).rstrip('/')}/presslens/{job_name}-{uuid.uuid4().hex}"
        log.info("%s writes to %s", job_name, root)
        return cls(spark, root)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def child(self, name: str) -> "Workspace":
        return Workspace(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back."""
        if not self.keeps(name):
            df.write.parquet(
                self._claim(name), mode="overwrite", partitionBy=list(partition_by)
            )
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )

    def stage(self, name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Like :meth:`write`, but takes a callable so a resumed run can skip building an expensive DataFrame."""
        return self.read(name) if self.keeps(name) else self.write(name, build_df())

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Export a table as CSV with a header for external tools and read it back.

        CSV does not distinguish null strings from empty ones; both are read back as empty.
        """
        no_trim_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        df.write.options(**CSV_DIALECT, **no_trim_options).csv(
            self._claim(name), mode="overwrite"
        )
        return (
            self.spark.read.schema(df.schema)
            .options(**CSV_DIALECT)
            .csv(self.path(name))
            .fillna("")
        )

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a small summary table with :meth:`write` and log its contents."""
        report_df = self.write(name, df)
        if log.isEnabledFor(logging.INFO):
            log.info("%s\n%s", name, report_df.toPandas().to_string(index=False))
        return report_df

    @contextmanager
    def bucketed(
        self, name: str, df: DataFrame, keys: Sequence[str], n_buckets: int
    ) -> Iterator[str]:
        """Write a table bucketed by ``keys`` so that joins on them do not shuffle it, and yield its catalog name.

        A completed table with the same bucket count is reused. Only the catalog entry is dropped on exit.
        """
        name = f"{name}-{n_buckets}"
        catalog_name = f"presslens_{uuid.uuid4().hex}"
        location = qualified_uri(self.spark, self._claim(name))
        columns = ", ".join(keys)
        try:
            if self.is_finished(name):
                self.spark.sql(
                    f"CREATE TABLE {catalog_name} ({df.schema.toDDL()}) USING parquet CLUSTERED BY ({columns}) "
                    f"SORTED BY ({columns}) INTO {n_buckets} BUCKETS LOCATION {{location}}",
                    location=unquote(location),
                )
            else:
                writer = (
                    df.repartition(n_buckets, *keys)
                    .write.bucketBy(n_buckets, *keys)
                    .sortBy(*keys)
                )
                writer.saveAsTable(
                    catalog_name,
                    format="parquet",
                    mode="overwrite",
                    path=unquote(location),
                )
            yield catalog_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {catalog_name}")

    def names(self) -> list[str]:
        """Return the sorted names of all entries in the workspace, including incomplete tables."""
        file_system, root = _resolve_hadoop_path(self.spark, self.root)
        statuses = file_system.listStatus(root) if file_system.exists(root) else []
        return sorted(status.getPath().getName() for status in statuses)

    def is_finished(self, name: str) -> bool:
        """Return whether the table has a ``_SUCCESS`` marker."""
        file_system, success_marker = _resolve_hadoop_path(
            self.spark, f"{self.path(name)}/_SUCCESS"
        )
        return file_system.exists(success_marker)

    def finished_tables(self) -> list[str]:
        return list(filter(self.is_finished, self.names()))

    def _claim(self, name: str) -> str:
        """Return the table's path if it is safe to write, recording ownership in a hidden marker file beside it."""
        file_system, table_path = _resolve_hadoop_path(self.spark, self.path(name))
        _, ownership_marker = _resolve_hadoop_path(
            self.spark, self.path(f".{name}.presslens")
        )
        if not file_system.exists(ownership_marker):
            if file_system.exists(table_path):
                raise FileExistsError(
                    f"{self.path(name)} exists and was not written by presslens"
                )
            file_system.createNewFile(ownership_marker)
        return self.path(name)

    def keeps(self, name: str) -> bool:
        """Return whether the table is reused from an earlier run."""
        return self.resuming and self.is_finished(name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
