"""Shared test helpers."""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from pathlib import Path
from statistics import fmean

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from presslens.plans.catalog import Plan
from presslens.sources.tables import SCHEMAS


@dataclass(frozen=True)
class PlanResult:
    data_dir: str
    rows: list[dict]
    physical_plan: str

    @classmethod
    def of(cls, spark: SparkSession, plan: Plan, data_dir: str) -> "PlanResult":
        df = plan(spark, data_dir)
        return cls(data_dir, collect_rows(df), physical_plan(df))


def runs(plans: Plan | Iterable[Plan], *data_fixtures: str):
    """Parametrise a test that uses ``result`` over the given plans and data directory fixture names."""
    plans = [plans] if callable(plans) else plans
    return pytest.mark.parametrize(
        ("plan", "data"), [(plan, name) for plan in plans for name in data_fixtures]
    )


def write_table(path: Path, table_name: str, rows: list[dict]) -> str:
    """Write rows to a single Parquet file with the schema of ``table_name``; missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to ``data_dir``; tables that are not provided are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""

    def sort_key(row: dict) -> tuple:
        non_floats = [value for value in row.values() if not isinstance(value, float)]
        return repr(non_floats), [
            value for value in row.values() if isinstance(value, float)
        ]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
        return left == right

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            map(values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> list:
    """Apply a column function to ``texts`` and return the results in input order."""
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return df.select(function(F.col("text"))).toArrow().column(0).to_pylist()


def balanced_accuracy(predictions: list[dict]) -> float:
    """Return the mean recall of the two classes."""
    return fmean(
        fmean(
            row["prediction"] == label for row in predictions if row["isfake"] == label
        )
        for label in (0, 1)
    )


def mean_recall(confusion_counts: dict) -> float:
    """Compute :func:`balanced_accuracy` from confusion matrix counts."""
    tp, fp, fn, tn = (confusion_counts[name] for name in ("tp", "fp", "fn", "tn"))
    return (tp / (tp + fn) + tn / (tn + fp)) / 2
