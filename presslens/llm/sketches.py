"""FracMinHash (scaled MinHash) document sketches, implemented with built-in Spark functions only.

A sketch keeps every shingle hash in the lowest fixed fraction of the hash range, so all texts sample the same
shingles and sketch size grows with text length. This allows detecting a short text inside a much longer one,
which a fixed-size sketch would miss. Sketches are also mergeable: their union is the sketch of the union.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslens.llm.words import bind, shingles, word_hashes
from presslens.operators.distribution import lookup_join
from presslens.sources.storage import materialize

SHINGLE_WORDS = 5
SCALE = 4

_HASH_RANGE = 1 << 63


def sketch(
    text: Column | str, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the sorted, distinct 63-bit hashes of about one in ``scale`` shingles of the full text, ignoring case.

    A text shorter than a shingle forms a single shingle. Null and empty texts produce an empty sketch.
    """
    hashes = bind(
        word_hashes(F.lower(text)),
        lambda words: shingles(words, shingle_words, _shingle_hash),
    )
    return F.sort_array(F.array_distinct(downsample_sketch(hashes, scale)))


def downsample_sketch(hashes: Column | str, scale: int) -> Column:
    """Downsample a sketch to the one its text would produce at a larger ``scale``."""
    return F.filter(hashes, lambda value: value <= (_HASH_RANGE - 1) // scale)


def merge(left: Column | str, right: Column | str) -> Column:
    """Return the sorted union of two sketches."""
    return F.sort_array(F.array_union(left, right))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of ``query`` shingles that also occur in ``reference``; 0 for an empty sketch."""
    return F.coalesce(
        F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query)),
        F.lit(0.0),
    )


def fingerprint(
    text: Column | str, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return a struct of the sketch ``hashes`` and a ``digest`` to distinguish short texts with empty sketches.

    Null is treated as an empty string. Identical texts have identical fingerprints.
    """
    digest = F.xxhash64(F.coalesce(text, F.lit("")))
    return F.struct(
        digest.alias("digest"), sketch(text, scale, shingle_words).alias("hashes")
    )


def containment_similarity(left: Column, right: Column) -> Column:
    """Estimate from fingerprints the containment of the smaller text in the larger: 0 to 1, and 1 if identical."""
    n_shared = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    overlap_ratio = n_shared / F.greatest(
        F.least(F.size(left["hashes"]), F.size(right["hashes"])), F.lit(1)
    )
    return F.when(left["digest"] == right["digest"], 1.0).otherwise(overlap_ratio)


def format_fingerprint(value: Column) -> Column:
    """Serialize a fingerprint as hexadecimal ``digest:hash,hash,...`` for external tools."""
    hashes = F.array_join(F.transform(value["hashes"], lambda item: F.hex(item)), ",")
    return F.concat(F.hex(value["digest"]), F.lit(":"), hashes)


def merge_sketches(sketches_df: DataFrame) -> DataFrame:
    """Merge all sketches in the ``hashes`` column, returning one ``hash`` per row since the size is unbounded."""
    return sketches_df.select(F.explode("hashes").alias("hash")).distinct()


def containment_in_corpus(sketches_df: DataFrame, corpus_df: DataFrame) -> DataFrame:
    """Return, per ``doc_id``, the ``containment`` of its ``hashes`` in a corpus sketch from :func:`merge_sketches`.

    Null and empty sketches give 0. Rows with the same ``doc_id``, including null, count as one document.
    """
    hashes_df = materialize(
        sketches_df.select("doc_id", F.explode_outer("hashes").alias("hash"))
    )
    joined_df = lookup_join(
        hashes_df,
        corpus_df.select("hash", F.lit(1).alias("found")),
        ["hash"],
        ["doc_id"],
    )
    return joined_df.groupBy("doc_id").agg(
        F.avg(F.zeroifnull("found")).alias("containment")
    )


def _shingle_hash(*words: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*words), 1)
