"""Bloom filters that drop most non-matching rows before a join shuffles them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, bitwise_not, broadcast, col, expr

KEYS_PER_WORD, MOST_WORDS = 8, 2**20


def _build_bloom_filter(keys_df: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Return a Bloom filter as a broadcast table of 64-bit words, and the join condition that tests membership."""
    n_words = min(1 << (keys_df.count() // KEYS_PER_WORD).bit_length(), MOST_WORDS)
    word_index = col(key).bitwiseAND(n_words - 1)
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int({key} >>> {shift} & 63))" for shift in (46, 52, 58)
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return broadcast(bloom_filter), (word_index == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key``, a 64-bit hash, is in the materialized ``keys_df``, plus some false positives.

    Each key sets three bits in one word of the filter, which is broadcast as a table of at most
    `MOST_WORDS` rows. The false positive rate is under 4% for up to 8 million keys and rises beyond
    that. Rows with the same key are either all kept or all dropped.
    """
    return df.join(*_build_bloom_filter(keys_df, key), "left_semi")


def with_bloom_filter_match(
    df: DataFrame, keys_df: DataFrame, key: str, name: str
) -> DataFrame:
    """Add a boolean column ``name`` indicating whether `apply_bloom_filter` would keep each row."""
    joined = df.join(*_build_bloom_filter(keys_df, key), "left")
    return joined.withColumn(name, col("_word").isNotNull()).drop("_word", "_bits")
