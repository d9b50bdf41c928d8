"""Reader for scraped article CSV files with a header, quoted multiline fields and invalid UTF-8 bytes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.sources.csv_records import read_records
from presslens.sources.deliveries import original_file_name
from presslens.sources.tables import ARTICLE_FIELDS

COMPLETE = "complete"
SHORT = "short"
REJECTED = "rejected"
REPLACEMENT_CHARACTER = "\ufffd"

# The first field is an index, which is dropped.
N_FIELDS = 1 + len(ARTICLE_FIELDS)

# _FIELD matches a comma and the next field. Text after a closing quote is kept verbatim in the value.
_QUOTED = r'"((?:[^"]++|"")*+)"?'
_FIELD = rf",((?:{_QUOTED})?[^,]*+)"


def read_article_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read and parse all records from a directory of article CSV files.

    In addition to ``file_name`` and the article fields, each row contains:

    ``record_no``   position in the file, where the header is record 0
    ``status``      complete, short (padded with nulls) or rejected (one or more extra fields)
    ``damaged``     whether the record contains U+FFFD, the replacement for invalid bytes
    ``raw_record``  the unparsed record text
    """
    records = read_records(spark, input_dir).filter(F.col("record_no") > 0)
    fields = F.regexp_extract_all(F.concat(F.lit(","), "raw_record"), F.lit(_FIELD), 1)
    decoded = records.withColumn(
        "raw_record", F.make_valid_utf8(F.col("text").cast("string"))
    )
    # The explode blocks predicate pushdown, which would otherwise reparse the record for each filter.
    parsed = decoded.withColumn("fields", F.explode(F.array(fields)))
    n_fields = F.size("fields")
    return parsed.select(
        original_file_name("file").alias("file_name"),
        *(
            _unquote_field(F.get("fields", i)).alias(name)
            for i, name in enumerate(ARTICLE_FIELDS, start=1)
        ),
        "record_no",
        F.when(n_fields < N_FIELDS, SHORT)
        .when(n_fields > N_FIELDS, REJECTED)
        .otherwise(COMPLETE)
        .alias("status"),
        F.col("raw_record").contains(REPLACEMENT_CHARACTER).alias("damaged"),
        "raw_record",
    )


def filter_accepted_articles(records: DataFrame) -> DataFrame:
    return records.filter(F.col("status") != REJECTED).drop(
        "record_no", "status", "damaged", "raw_record"
    )


def audit_files(manifest: DataFrame, records: DataFrame) -> DataFrame:
    """Add total, per-status and damaged record counts to each ``file_name`` in the manifest."""
    record_counts = records.groupBy("file_name").agg(
        F.count("*").alias("n_records"),
        *(
            F.count_if(F.col("status") == s).alias(f"n_{s}")
            for s in (COMPLETE, SHORT, REJECTED)
        ),
        F.count_if("damaged").alias("n_damaged"),
    )
    return manifest.join(record_counts, "file_name", "left").fillna(
        0, record_counts.columns[1:]
    )


def _unquote_field(field: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if the result is empty."""
    unescaped = F.replace(F.regexp_extract(field, _QUOTED, 1), F.lit('""'), F.lit('"'))
    suffix = F.regexp_replace(field, rf"\A{_QUOTED}", "")
    value = F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)
    return F.when(~field.isin("", '"', '""'), value)
