"""Reader for fact-checked claims in TSV files with no header or quoting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.sources.deliveries import original_file_name
from presslens.sources.lines import restore_raw_lines, read_lines
from presslens.sources.tables import CLAIM_COUNTS, CLAIM_FIELDS

ORIGIN_PATTERN = r"(train|valid|test)\.tsv\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def read_claim_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse every non-empty line of the claim files in ``input_dir``.

    In addition to ``file_name`` and the claim fields, each row has:

    ``origin``      train, valid or test if the file name indicates one, otherwise null
    ``rejected``    whether the line has too many fields; short lines are padded with nulls
    ``raw_record``  the unparsed line

    The files are read as text because Spark's CSV reader drops lines containing only tabs or spaces.
    Large files are split across tasks. A carriage return is stripped only when it precedes a line feed.
    """
    line = F.when(F.col("lacks_feed"), F.col("text")).otherwise(
        F.regexp_replace("text", r"\r\z", "")
    )
    lines = (
        restore_raw_lines(read_lines(spark, input_dir))
        .select(original_file_name("file").alias("file_name"), line.alias("raw_record"))
        .filter(F.col("raw_record") != "")
        .withColumn("fields", F.split("raw_record", "\t"))
    )
    return lines.select(
        "file_name",
        F.nullif(F.regexp_extract("file_name", ORIGIN_PATTERN, 1), F.lit("")).alias(
            "origin"
        ),
        *(
            _cast_field(name, F.get("fields", index)).alias(name)
            for index, name in enumerate(CLAIM_FIELDS)
        ),
        (F.size("fields") > len(CLAIM_FIELDS)).alias("rejected"),
        "raw_record",
    )


def _cast_field(name: str, field: Column) -> Column:
    if name in CLAIM_COUNTS:
        return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("int"))
    return F.when(field != "", field)
