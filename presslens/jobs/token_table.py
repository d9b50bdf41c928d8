"""An incrementally updated frequency table of preprocessed tokens.

Each load commits a new table version, named by sequence number and load id. The versions also track
which loads have completed: partially written versions are ignored, and readers keep seeing the
latest committed one. Cleanup of older versions is left to the directory's retention policy.
"""

import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from presslens.operators.distribution import spread
from presslens.operators.frequencies import merge_token_counts, count_processed_tokens
from presslens.operators.preprocessing import TEXT_FIELDS, fill_missing
from presslens.sources.storage import Workspace
from presslens.sources.tables import read_stop_words, read_table

COUNTS_SCHEMA = "token string, n_occurrences bigint"
LOAD_ID = r"[\w.-]+"
VERSION = re.compile(rf"(?P<number>\d{{8}})-(?P<load_id>{LOAD_ID})")


def merge_load(
    spark: SparkSession, articles: str, stop_words: str, load_id: str, output: str
) -> DataFrame:
    """Merge the token counts of one load of articles into the table at ``output``. Idempotent per ``load_id``."""
    load_df = read_table(spark, "articles", articles)
    return apply_load(
        Workspace(spark, output), load_id, load_df, read_stop_words(spark, stop_words)
    )


def apply_load(
    workspace: Workspace, load_id: str, articles: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Merge one load's token counts into the stored counts and return the totals. Earlier loads are not reread."""
    if not re.fullmatch(LOAD_ID, load_id):
        raise ValueError(
            f"a load id may hold letters, digits, '_', '.' and '-', unlike {load_id!r}"
        )
    versions = _list_versions(workspace)
    if any(version["load_id"] == load_id for version in versions):
        return read_current_counts(workspace)
    new_counts = count_processed_tokens(
        fill_missing(spread(articles, "row_no")), TEXT_FIELDS, stop_words
    )
    next_version = int(versions[-1]["number"]) + 1 if versions else 1
    return workspace.write(
        f"{next_version:08d}-{load_id}",
        merge_token_counts(read_current_counts(workspace).union(new_counts)),
    )


def read_current_counts(workspace: Workspace) -> DataFrame:
    """Read (token, n_occurrences) from the latest committed version."""
    latest_paths = [
        workspace.path(version.group()) for version in _list_versions(workspace)[-1:]
    ]
    return workspace.spark.read.schema(COUNTS_SCHEMA).parquet(*latest_paths)


def _list_versions(workspace: Workspace) -> list[re.Match]:
    return list(filter(None, map(VERSION.fullmatch, workspace.finished_tables())))
