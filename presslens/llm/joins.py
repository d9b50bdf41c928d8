"""Join sparse per-document results back to the documents without shuffling all of the text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslens.operators.distribution import is_small
from presslens.sources.storage import materialize

# Maximum number of 64-bit rows in the broadcast Bloom filter, regardless of the lookup table's size.
FILTER_SLOTS = 1_000_000


def sparse_lookup(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join wide, mostly unmatched ``rows`` with ``lookup_df``, which must have one row per key.

    A small lookup table is broadcast. Otherwise, a single-hash Bloom filter of its keys is broadcast, and only
    rows that pass it are shuffled. At ten million keys, the false positive rate is about 1 in 7. A saturated
    filter passes every row, so the filter never affects correctness. Null keys never match.
    """
    lookup_df = materialize(lookup_df)
    if is_small(lookup_df):
        return rows.join(F.broadcast(lookup_df), list(join_keys), "left")

    key_hash = F.xxhash64(
        *(F.col(name).cast(lookup_df.schema[name].dataType) for name in join_keys)
    )
    slot = F.pmod(key_hash, F.lit(FILTER_SLOTS))
    bit = F.shiftrightunsigned(key_hash, 58).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    bloom_filter = materialize(
        lookup_df.groupBy(slot.alias("_slot")).agg(F.bit_or(mask).alias("_bits"))
    )

    probed = rows.withColumn("_slot", slot).join(
        F.broadcast(bloom_filter), "_slot", "left"
    )
    may_match = F.zeroifnull("_bits").bitwiseAND(mask) != 0
    joined = (
        probed.filter(may_match)
        .drop("_slot", "_bits")
        .join(lookup_df, list(join_keys), "left")
    )
    return joined.unionByName(
        probed.filter(~may_match).drop("_slot", "_bits"), allowMissingColumns=True
    )
