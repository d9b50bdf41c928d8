"""Reader for article bundles: text files containing multiple articles delimited by a separator."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.functions.text import trim_space
from presslens.operators.ordering import integer_range_buckets, with_running_aggregates
from presslens.sources.deliveries import original_file_name
from presslens.sources.lines import restore_raw_lines, read_lines
from presslens.sources.storage import materialize

SEPARATOR = "---"
MAX_WHOLE_FILE_BYTES = 16 << 20


def read_bundles(
    spark: SparkSession, input_dir: str, max_whole_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Return one row per non-blank article with ``file_name``, 1-based ``article_no`` and trimmed ``content``.

    Files up to ``max_whole_bytes`` are each read and split in a single task. Larger files are read
    line by line in parallel.
    """
    segments = F.transform(F.split(F.make_valid_utf8("value"), SEPARATOR), trim_space)
    articles = (
        spark.read.text(input_dir, wholetext=True)
        .filter(F.col("_metadata.file_size") <= max_whole_bytes)
        .select(original_file_name().alias("file_name"), "value")
        .select(
            "file_name",
            F.posexplode(F.array_remove(segments, "")).alias("position", "content"),
        )
        .select("file_name", (F.col("position") + 1).alias("article_no"), "content")
    )
    lines = read_lines(spark, input_dir).filter(F.col("size") > max_whole_bytes)
    return (
        articles
        if lines.isEmpty()
        else articles.union(_parse_bundle_lines(restore_raw_lines(lines)))
    )


def _parse_bundle_lines(lines: DataFrame) -> DataFrame:
    """Reassemble articles by grouping line fragments on the number of preceding separators in the file."""
    lines = lines.withColumn("parts", F.split("text", SEPARATOR)).drop("text")
    buckets = [F.col("split"), *integer_range_buckets("line_no", 32)]
    n_separators = F.size("parts") - 1
    indexed_lines = with_running_aggregates(
        lines, ["file"], buckets, "line_no", {"last_piece": n_separators}
    )
    text = F.expr(r"listagg(part, '\n') WITHIN GROUP (ORDER BY split, line_no)")
    articles = materialize(
        indexed_lines.select("*", F.posexplode("parts").alias("position", "part"))
        .groupBy(
            "file",
            (F.col("last_piece") - n_separators + F.col("position")).alias("piece"),
        )
        .agg(trim_space(text).alias("content"))
        .filter(F.col("content") != "")
    )
    numbered = with_running_aggregates(
        articles,
        ["file"],
        integer_range_buckets("piece", 32),
        "piece",
        {"article_no": F.lit(1)},
    )
    return numbered.select(
        original_file_name("file"), F.col("article_no").cast("int"), "content"
    )
