"""Deterministic, exact-size splits and samples.

Each row gets a pseudo-random draw derived from its unique key. To select exactly m rows of a class,
its m-th smallest draw is used as a threshold. The threshold is found with two or three small histograms
over the key column, after which selection is a plain column expression: the rows themselves are
never sorted, shuffled or joined, regardless of class size.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslens.functions.numeric import draw, seeded_uniform
from presslens.operators.distribution import collect_small
from presslens.operators.ordering import top_k_rows

SPLIT_SEED = 1000
SAMPLE_SEED = 1
SAMPLE_SHARE = 0.3
TRAIN, VAL, TEST = SPLITS = ("train", "val", "test")
TRAIN_SHARE = Fraction(8, 10)

# Number of leading bits of a draw resolved by the first histogram, and added by each refinement pass.
FIRST_BITS = 8
FURTHER_BITS = 16

# Returns the number of rows to select from a class, given its size and the sizes of all classes.
Quota = Callable[[int, Collection[int]], int]


def with_split(
    df: DataFrame,
    key: str = "row_no",
    stratify_by: str | None = "isfake",
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Add a stratified train/val/test ``split`` column.

    Per class, 80% of rows go to train and half of the remainder to val, both rounded down.
    The rest go to test. With ``stratify_by=None``, all rows are treated as one class.
    """

    def train_quota(size: int, _: Collection[int]) -> int:
        return int(size * TRAIN_SHARE)

    def train_val_quota(size: int, sizes: Collection[int]) -> int:
        return (size + train_quota(size, sizes)) // 2

    stratum = F.col(stratify_by) if stratify_by else F.lit(0)
    is_train, is_train_or_val = _quota_masks(
        df, stratum, draw(key, seed, "split"), [train_quota, train_val_quota]
    )
    return df.withColumn(
        "split", F.when(is_train, TRAIN).when(is_train_or_val, VAL).otherwise(TEST)
    )


def in_split(*names: str) -> Column:
    return F.col("split").isin(*names)


def exact_sample_mask(
    df: DataFrame,
    fraction: float,
    among: Column,
    key: str = "row_no",
    seed: int = SAMPLE_SEED,
) -> Column:
    """Return a mask selecting exactly ``fraction`` of the rows matching ``among``, to the nearest row."""
    quotas = [lambda size, _: round(size * fraction)]
    return _quota_masks(df, F.when(among, 0), draw(key, seed, "sample"), quotas)[0]


def balanced_sample_mask(
    df: DataFrame, label: Column, key: str = "row_no", seed: int = SPLIT_SEED
) -> Column:
    """Return a mask that downsamples each class to the minority class size. It is false for null labels."""
    return _quota_masks(
        df, label, draw(key, seed, "balance"), [lambda _, sizes: min(sizes)]
    )[0]


def bernoulli_sample(
    df: DataFrame, fraction: float, key: str = "row_no", seed: int = SAMPLE_SEED
) -> DataFrame:
    """Keep each row with probability ``fraction``, without an extra pass over the data."""
    return df.filter(seeded_uniform(key, seed, "sample") < fraction)


def collect_sample(
    df: DataFrame, n_rows: int, size: int, key: str, salt: str
) -> pa.Table:
    """Collect up to ``size`` of the ``n_rows`` input rows, in a reproducible random order."""
    randomized_df = df.withColumn("_draw", seeded_uniform(key, SAMPLE_SEED, salt))
    candidates = randomized_df.filter(F.col("_draw") * n_rows < 3 * size)
    return top_k_rows(candidates, [F.asc("_draw")], size).drop("_draw").toArrow()


def _quota_masks(
    df: DataFrame, stratum: Column, random_draw: Column, quotas: Sequence[Quota]
) -> list[Column]:
    """Return one mask per quota, selecting that many rows per stratum by smallest ``random_draw``."""
    draws = df.select(stratum.alias("stratum"), random_draw.alias("draw")).dropna(
        subset="stratum"
    )
    shift = 64 - FIRST_BITS
    histograms = _histograms(draws, shift)
    sizes = {label: sum(counts.values()) for label, counts in histograms.items()}
    # Maps (stratum, quota) to the bucket containing the last selected row and its rank within that bucket.
    thresholds = {
        (label, quota): _locate_rank(histograms[label], rank)
        for label, size in sizes.items()
        for quota in quotas
        if (rank := quota(size, sizes.values())) > 0
    }
    while thresholds and shift > 0:
        buckets = {(label, bucket) for (label, _), (bucket, _) in thresholds.items()}
        in_threshold_bucket = _any(
            (F.col("stratum") == label) & (F.shiftright("draw", shift) == bucket)
            for label, bucket in buckets
        )
        max_bucket_size = max(histograms[label][bucket] for label, bucket in buckets)
        added_bits = (
            shift if max_bucket_size <= 1 << FURTHER_BITS else min(shift, FURTHER_BITS)
        )
        shift -= added_bits
        histograms = _histograms(draws.filter(in_threshold_bucket), shift)
        for (label, quota), (bucket, rank) in thresholds.items():
            child_counts = {
                child: n
                for child, n in histograms[label].items()
                if child >> added_bits == bucket
            }
            thresholds[label, quota] = _locate_rank(child_counts, rank)
    return [
        _any(
            stratum.eqNullSafe(label) & (random_draw <= thresholds[label, quota][0])
            for label in sizes
            if (label, quota) in thresholds
        )
        for quota in quotas
    ]


def _histograms(draws: DataFrame, shift: int) -> dict[object, dict[int, int]]:
    counts = draws.groupBy(
        "stratum", F.shiftright("draw", shift).alias("bucket")
    ).count()
    histograms = defaultdict(dict)
    for row in collect_small(counts, "the histogram of the classes").to_pylist():
        histograms[row["stratum"]][row["bucket"]] = row["count"]
    return histograms


def _locate_rank(histogram: dict[int, int], rank: int) -> tuple[int, int]:
    """Return the bucket containing the row at 1-based ``rank``, and the row's rank within that bucket."""
    for bucket, count in sorted(histogram.items()):
        if rank <= count:
            return bucket, rank
        rank -= count
    raise ValueError("more rows were asked for than the class has")


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))
