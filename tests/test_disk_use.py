"""Disk usage tests: class balancing must not accumulate copies of the vectors on disk."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark import SparkFiles
from pyspark.ml.linalg import Vectors
from presslens.sources.storage import materialize, get_checkpoint_dir

N_REAL, N_FAKE, WIDTH = 900, 1_000, 1_000
MINORITY_BYTES = 8 * N_REAL * WIDTH


@pytest.fixture(scope="module")
def labelled(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(N_REAL + N_FAKE, 2)) @ rng.normal(size=(2, WIDTH))
    rows = [
        (n, int(n >= N_REAL), Vectors.dense(vector)) for n, vector in enumerate(vectors)
    ]
    return materialize(spark.createDataFrame(rows, ["id", "isfake", "vector"]))


def checkpoint_files(spark) -> set[Path]:
    return set(Path(urlparse(get_checkpoint_dir(spark)).path).glob("*/rdd-*/part-*"))


def shuffle_files() -> set[Path]:
    app_temp_dir = Path(SparkFiles.getRootDirectory()).parent
    return set(app_temp_dir.parent.glob("blockmgr-*/*/shuffle_*.data"))


def total_bytes(files: set[Path]) -> int:
    return sum(file.stat().st_size for file in files if file.exists())


def test_materialized_result_survives_shuffle_cleanup(spark):
    initial_files = shuffle_files()
    shuffled_df = spark.range(1_000).repartition(4)
    materialized_df = materialize(shuffled_df, free_shuffles=True)
    assert not shuffle_files() - initial_files
    assert (
        sorted(materialized_df.collect())
        == sorted(shuffled_df.collect())
        == spark.range(1_000).collect()
    )
    assert shuffle_files() - initial_files
