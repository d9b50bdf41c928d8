"""The training set and scorer interface shared by all classifiers."""

import math
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslens.operators.labelling import count_by_class
from presslens.sources.storage import materialize

# Training runs hundreds of short jobs. Below this size, a task's launch overhead exceeds its run time.
MIN_ROWS_PER_TASK = 5_000
# Every task of every job returns a full gradient or histogram, so one task per core is enough up to this size.
MAX_ROWS_PER_TASK = 250_000


class Scorer(Protocol):
    def scored(self, df: DataFrame) -> DataFrame:
        """Add a finite ``score`` computed from the ``vector`` column. A positive score means fake."""


@dataclass(frozen=True)
class TrainingSet:
    """Materialised (isfake, vector) rows, which are reread from storage if an executor is lost during training."""

    rows: DataFrame
    width: int
    n_real: int
    n_fake: int
    tasks: int

    @classmethod
    def of(cls, df: DataFrame, width: int, stored: bool = False) -> "TrainingSet":
        """Build a training set, materialising the rows first unless they are already ``stored``."""
        rows = df.select("isfake", "vector")
        rows = rows if stored else materialize(rows)
        n_real, n_fake = count_by_class(rows)
        n_rows = n_real + n_fake
        cores = df.sparkSession.sparkContext.defaultParallelism
        tasks = max(
            min(
                math.ceil(n_rows / MIN_ROWS_PER_TASK),
                cores * math.ceil(n_rows / cores / MAX_ROWS_PER_TASK),
            ),
            1,
        )
        # Setting the feature and class counts in the metadata saves MLlib the passes needed to infer them.
        annotated = rows.withMetadata(
            "vector", {"ml_attr": {"num_attrs": width}}
        ).withMetadata("isfake", {"ml_attr": {"type": "nominal", "num_vals": 2}})
        return cls(annotated.coalesce(tasks), width, n_real, n_fake, tasks)

    @property
    def size(self) -> int:
        return self.n_real + self.n_fake

    @property
    def is_learnable(self) -> bool:
        """Whether both classes are present and there is at least one feature."""
        return min(self.n_real, self.n_fake, self.width) > 0

    def weighted(self, balanced: bool) -> DataFrame:
        """Add a sample ``weight`` column that gives both classes equal total weight if ``balanced``, or else is 1."""
        class_size = F.when(F.col("isfake") == 1, self.n_fake).otherwise(self.n_real)
        return self.rows.withColumn(
            "weight", self.size / 2 / class_size if balanced else F.lit(1.0)
        )
