"""Join a large table to a smaller one that matches few of its keys but is too large to broadcast.

A Bloom filter of the join keys is broadcast instead. Rows that it rules out skip the shuffle, and the rest go
through a regular join, so the result is exact. The filter's size is capped: beyond about twenty million keys
it saturates, and a growing number of false positives are shuffled too. The large table is read twice.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEYS_PER_WORD = 4
_MAX_WORDS = 2**21


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter sized for about `key_count` values of `key`. Its expressions are SQL so views can reuse them.

    The filter is stored as a table of (_word, _bits), where each key sets three bits of one 64-bit word.
    """

    key: Sequence[str]
    key_count: int

    @property
    def word(self) -> str:
        return f"pmod({self._digest}, {min(self.key_count // _KEYS_PER_WORD + 1, _MAX_WORDS)})"

    @property
    def bits(self) -> str:
        return " | ".join(
            f"shiftleft(1L, int(shiftright({self._digest}, {shift}) & 63))"
            for shift in (40, 48, 56)
        )

    @property
    def may_match(self) -> str:
        """SQL predicate for the membership test. The row must already be joined to its filter word."""
        return f"(({self.bits}) & ~nvl(_bits, 0L)) = 0"

    @property
    def _digest(self) -> str:
        return f"xxhash64({', '.join(f'`{name}`' for name in self.key)})"

    def words(self, df: DataFrame) -> DataFrame:
        return df.groupBy(F.expr(self.word).alias("_word")).agg(
            F.bit_or(F.expr(self.bits)).alias("_bits")
        )

    def left_join(
        self, large_df: DataFrame, small_df: DataFrame, words: DataFrame
    ) -> DataFrame:
        """Left join `large_df` to `small_df`. Key types must match, and `words` must cover all keys of `small_df`."""
        probed = large_df.join(
            F.broadcast(words), F.expr(f"{self.word} = _word"), "left"
        )
        candidates = probed.filter(self.may_match).select(*large_df.columns)
        unmatched = probed.filter(f"NOT ({self.may_match})").select(*large_df.columns)
        return candidates.join(small_df, list(self.key), "left").unionByName(
            unmatched, allowMissingColumns=True
        )


def sparse_join(
    large_df: DataFrame, small_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left join when most of `large_df` has no match. `small_df` is read three times; materialize it if expensive."""
    bloom_filter = BloomFilter(key, small_df.count())
    return bloom_filter.left_join(large_df, small_df, bloom_filter.words(small_df))
