"""Semi and anti joins of a large table against a smaller one, without shuffling the whole large table.

Once the smaller table is too large to broadcast, a plain join shuffles and sorts both. A Bloom filter
of its keys has a bounded size, so it can always be broadcast, and only the rows that pass it need the
exact join. The filter's size affects the cost but never the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, broadcast, col, expr, xxhash64

# Each key sets four bits of one 64-bit word. With six keys per word, the false positive rate is about 2%.
KEYS_PER_WORD = 6
MAX_WORDS = 2_000_000
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_digest, {shift}) & 63))" for shift in (0, 6, 12, 18)
)


def split_by_bloom_filter(
    left: DataFrame, right: DataFrame, key: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``left`` into rows whose ``key`` may occur in ``right`` and rows whose key definitely doesn't.

    Rows with the same key go to the same output, and neither output is shuffled. ``right`` is read twice.
    """
    if left.isEmpty():
        return left, left
    # Cast to the left key types, because equal numbers of different types hash differently.
    cast_key_cols = (
        col(f"_{index}").try_cast(field.dataType)
        for index, field in enumerate(left.select(*key).schema)
    )
    right_keys = right.select(*key).toDF(*(f"_{index}" for index in range(len(key))))
    key_hashes = right_keys.select(xxhash64(*cast_key_cols).alias("_digest"))
    (n_keys,) = key_hashes.select(approx_count_distinct("_digest")).first()
    word_index = expr(
        f"shiftrightunsigned(_digest, 24) % {min(n_keys // KEYS_PER_WORD + 1, MAX_WORDS)}"
    )
    bloom_filter = key_hashes.groupBy(word_index.alias("_word")).agg(
        expr(f"bit_or({_BLOOM_MASK_SQL}) AS _bits")
    )
    hashed = left.withColumn("_digest", xxhash64(*key)).withColumn("_word", word_index)
    probed = hashed.join(broadcast(bloom_filter), "_word", "left")
    might_match = expr(f"(({_BLOOM_MASK_SQL}) & ~coalesce(_bits, 0L)) = 0")
    temp_cols = "_digest", "_word", "_bits"
    return probed.filter(might_match).drop(*temp_cols), probed.filter(
        ~might_match
    ).drop(*temp_cols)


def semi_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose ``key`` occurs in ``right``."""
    candidates, _ = split_by_bloom_filter(left, right, key)
    return candidates.join(right, list(key), "left_semi")


def anti_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose ``key`` doesn't occur in ``right``. ``left`` is read twice."""
    candidates, unmatched = split_by_bloom_filter(left, right, key)
    return unmatched.unionByName(candidates.join(right, list(key), "left_anti"))
