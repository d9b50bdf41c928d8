"""Read source files line by line and recover the details that Spark's text reader discards.

The text reader drops the byte-order mark (BOM) and does not report whether a file ends with a newline. Both
can be inferred from the difference between the file size and the total line length, counting one newline per line.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.operators.distribution import lookup_join
from presslens.sources.storage import materialize

BYTE_ORDER_MARK = "\ufeff"
SIZE_DELTAS_WITH_BOM = (2, 3)
SIZE_DELTAS_WITHOUT_FINAL_NEWLINE = (-1, 2)
COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|deflate|lz4|snappy|zst)\z"


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each ``line`` as bytes, with the URI and ``size`` of its ``file`` and the offset of its ``split``."""
    return spark.read.text(input_dir, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_block_length").alias("split_length"),
        F.col("value").cast("binary").alias("line"),
    )


def restore_raw_lines(lines: DataFrame) -> DataFrame:
    """Return (file, split, line_no, text, lacks_feed) for each line, with any BOM restored.

    ``line_no`` increases monotonically within a split. The input is materialized because it is used twice.
    """
    lines = materialize(lines.withColumn("line_no", F.monotonically_increasing_id()))
    position = F.struct("split", "line_no")
    file_stats = lines.groupBy("file").agg(
        F.min(position).alias("first"),
        F.max(position).alias("last"),
        (F.max("size") - F.sum(F.length("line") + 1)).alias("shortfall"),
    )
    size_delta = F.when(
        ~F.col("file").rlike(COMPRESSED_FILE_PATTERN), F.col("shortfall")
    ).otherwise(0)
    bom = F.when(
        (position == F.col("first")) & size_delta.isin(*SIZE_DELTAS_WITH_BOM),
        BYTE_ORDER_MARK,
    )
    return lookup_join(lines, file_stats, ["file"], ["line_no"]).select(
        "file",
        "split",
        "line_no",
        F.concat_ws("", bom, F.make_valid_utf8(F.col("line").cast("string"))).alias(
            "text"
        ),
        (
            (position == F.col("last"))
            & size_delta.isin(*SIZE_DELTAS_WITHOUT_FINAL_NEWLINE)
        ).alias("lacks_feed"),
    )
