"""Bloom filtering to rule out non-matching rows without a shuffle, for key sets of any size."""

from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod

from tillbook.workspace import get_broadcast_limit, pin

_BYTES_PER_WORD = 96
_MIN_FILTER_WORDS = 4096


class BloomFilter:
    """A Bloom filter over 64-bit key hashes, stored as a table of words that is always small enough to broadcast.

    False positives are possible, so matches need an exact check. The false positive rate is under 1% at four
    keys per word. More keys increase downstream shuffling but never cause false negatives.
    """

    def __init__(self, keys: DataFrame, key_hash: Column):
        num_words = max(
            get_broadcast_limit(keys.sparkSession) // _BYTES_PER_WORD, _MIN_FILTER_WORDS
        )
        self._word = pmod("_sieve_digest", lit(num_words))
        by_word = keys.select(key_hash.alias("_sieve_digest")).groupBy(
            self._word.alias("_sieve_word")
        )
        self._words = pin(by_word.agg(bit_or(_bit_mask()).alias("_sieve_bits"))).frame

    def mark(self, df: DataFrame, key_hash: Column, flag_col: str) -> DataFrame:
        """Add a boolean column that is true for rows whose key might be in the filter."""
        hashed = df.withColumn("_sieve_digest", key_hash)
        joined = hashed.join(
            broadcast(self._words), self._word == col("_sieve_word"), "left"
        )
        might_contain = (
            col("_sieve_bits").bitwiseAND(_bit_mask()).eqNullSafe(_bit_mask())
        )
        return joined.withColumn(flag_col, might_contain).drop(
            "_sieve_digest", "_sieve_word", "_sieve_bits"
        )

    def split(self, df: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split the rows into possible matches and definite non-matches."""
        flagged = self.mark(df, key_hash, "_caught")
        return flagged.filter("_caught").drop("_caught"), flagged.filter(
            "NOT _caught"
        ).drop("_caught")


@cache
def _bit_mask() -> Column:
    """Return the mask of the four bits that a hash sets in its word."""
    bits = (
        expr(f"shiftleft(1L, int(shiftright(_sieve_digest, {shift}) & 63))")
        for shift in (40, 46, 52, 58)
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)
