"""A Bloom filter that separates out rows unaffected by a change without shuffling them."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from quotemill.session import checkpoint

# Gives a false positive rate of about 10% with six million keys.
MAX_WORDS = 2**19


class BloomFilterResult(NamedTuple):
    """Rows split into definite non-matches (`clear`) and possible matches (`suspects`)."""

    clear: DataFrame
    suspects: DataFrame


class KeyBloomFilter:
    """A Bloom filter of keys, capped at `max_words` 64-bit words so it can always be broadcast.

    There are no false negatives, and rows with equal keys get the same result. More keys only raise
    the false positive rate, so possible matches need an exact check. Key matching is null-safe.
    """

    def __init__(self, keys: DataFrame, max_words: int = MAX_WORDS):
        typed_keys = ", ".join(
            f"cast(`{name}` AS {sql_type})" for name, sql_type in keys.dtypes
        )
        key_hash = f"xxhash64({typed_keys})"
        masks = (
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
        self._word = expr(f"pmod({key_hash}, {max_words})")
        self._bits = expr(" | ".join(masks))
        words = keys.groupBy(self._word.alias("_word")).agg(
            bit_or(self._bits).alias("_bits")
        )
        self._words = broadcast(checkpoint(words))

    def sift(self, df: DataFrame) -> BloomFilterResult:
        """Split `df` by probing the filter with its key columns. Each output scans `df` once."""
        probed = df.join(self._words, self._word == col("_word"), "left")
        might_match = col("_bits").bitwiseAND(self._bits).eqNullSafe(self._bits)
        splits = (probed.filter(~might_match), probed.filter(might_match))
        return BloomFilterResult(*(split.drop("_word", "_bits") for split in splits))
