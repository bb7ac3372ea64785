"""Bloom filter pre-filtering to avoid shuffling rows that cannot match a join key."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancelens.operators.spreading import with_column_evaluated_once

BLOOM_FILTER_WORDS = 2**19
_BITS_PER_KEY = 4


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: str, n_words: int = BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key ``on`` may be in ``keys_df`` and rows that cannot match.

    ``df`` is not shuffled: a Bloom filter of at most ``n_words`` 64-bit words is broadcast,
    regardless of the number of keys. The false positive rate grows as the filter fills up. Rows
    with equal keys always end up in the same split, and null is treated as a key.
    """
    common_type = df.select(on).union(keys_df.select(on)).schema[0].dataType
    key_hash = F.xxhash64(F.col(on).cast(common_type))
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(n_words))
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    one = F.lit(1).cast("long")
    bitmask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)

    def filter_rows(condition: Column) -> DataFrame:
        # Prevent Spark from pushing a downstream semi or anti join on the key below this filter.
        return with_column_evaluated_once(
            probed.filter(condition).drop("_word", "_bits"), on, F.col(on)
        )

    return filter_rows(may_match), filter_rows(~may_match)
