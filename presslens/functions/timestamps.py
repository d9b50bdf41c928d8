"""Parse timestamps that the scraper stored as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?\z"


def extract_year(timestamp_str: Column) -> Column:
    """Extract the year from ``YYYY-MM-DD HH:MM:SS[.ffffff]``. Return null for other formats and invalid dates."""
    year = F.year(F.substring(timestamp_str, 1, 10).try_cast("date"))
    return F.when(timestamp_str.rlike(TIMESTAMP_PATTERN) & (year >= 1), year)
