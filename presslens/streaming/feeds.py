"""Streaming sources and sinks. A feed is a directory that receives new Parquet files for one table."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from presslens.sources.storage import Workspace
from presslens.sources.tables import SCHEMAS, Tables

FILES_PER_BATCH = 1_000
REPLAY_BATCHES = 3
BATCHES_PER_SNAPSHOT = 8


@dataclass(frozen=True)
class Replay:
    """A static table exposed as a feed, for backfilling through a streaming job."""

    folder: str
    files: list[str]

    @classmethod
    def of(cls, tables: Tables, name: str, workspace: Workspace) -> "Replay":
        """Use the table in place if it has at least one file per batch and core; otherwise write a repartitioned copy."""
        df = tables.read(name)
        files = df.inputFiles()
        min_files = REPLAY_BATCHES * tables.spark.sparkContext.defaultParallelism
        if len(files) >= min_files:
            return cls(tables.path(name), sorted(files))
        repartitioned_df = workspace.write("feed", df.repartition(min_files))
        return cls(workspace.path("feed"), sorted(repartitioned_df.inputFiles()))

    @property
    def files_per_batch(self) -> int:
        return max(len(self.files) // REPLAY_BATCHES, 1)


def read_table_stream(
    spark: SparkSession, name: str, input_dir: str, files_per_batch: int
) -> DataFrame:
    """Read ``input_dir`` as a Parquet stream with the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)


def run_available_now(writer: DataStreamWriter, workspace: Workspace) -> None:
    """Process all data added since the last checkpoint in ``workspace`` in micro-batches, then stop."""
    writer = writer.option("checkpointLocation", workspace.path("progress")).trigger(
        availableNow=True
    )
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class BatchTable:
    """An output table with one partition per micro-batch.

    A retried batch overwrites its own partition and readers see only completed partitions,
    which gives exactly-once semantics.
    """

    parts: Workspace
    schema: str

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.parts.write(f"batch={batch_id}", batch_df)

    def read(self) -> DataFrame:
        paths = map(self.parts.path, self.parts.finished_tables())
        return self.parts.spark.read.schema(self.schema).parquet(*paths)


@dataclass(frozen=True)
class MergedTable(BatchTable):
    """A merge-on-read :class:`BatchTable`. The ``merge`` aggregation must accept its own output as input.

    The merged result is periodically saved as a snapshot. Reads combine the latest snapshot with later partitions,
    so their cost does not grow with the age of the stream. Older snapshots and partitions may be deleted.
    """

    merge: Callable[[DataFrame], DataFrame]

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        super().write(batch_df, batch_id)
        snapshot_name = f"before={batch_id + 1:012}"
        if (
            batch_id + 1
        ) % BATCHES_PER_SNAPSHOT == 0 and not self._snapshots.is_finished(
            snapshot_name
        ):
            self._snapshots.write(snapshot_name, self.read())

    def read(self) -> DataFrame:
        snapshot_names = (
            name
            for name in reversed(self._snapshots.names())
            if re.fullmatch(r"before=\d+", name)
        )
        latest = next(filter(self._snapshots.is_finished, snapshot_names), None)
        paths, first_batch_id = (
            ([self._snapshots.path(latest)], int(latest.split("=")[1]))
            if latest
            else ([], 0)
        )
        paths += map(
            self.parts.path,
            takewhile(
                self.parts.is_finished, (f"batch={n}" for n in count(first_batch_id))
            ),
        )
        return self.merge(self.parts.spark.read.schema(self.schema).parquet(*paths))

    @property
    def _snapshots(self) -> Workspace:
        return Workspace(self.parts.spark, f"{self.parts.root}_snapshots")
