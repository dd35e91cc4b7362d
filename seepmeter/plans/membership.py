"""Filter a large stored table by a set of keys without shuffling the whole table."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from seepmeter.plans.skew import SizeAwareLookup, skew_join
from seepmeter.plans.staging import checkpoint

# These settings give the Bloom filter a false positive rate of about 1 in 200.
KEYS_PER_WORD = 4
BITS_PER_KEY = 5
# Caps the broadcast at 32 MB. Beyond the filter's capacity, the false positive rate increases.
MOST_WORDS = 2**21


class KeySet:
    """The distinct values of one column, such as the ids in a batch of changes.

    A set within the broadcast threshold is broadcast directly. A larger one is broadcast as a Bloom
    filter of bounded size, and only the rows that pass the filter are shuffled for the exact join.
    Set ``may_be_hot`` if one key can account for a large share of the rows being filtered.
    """

    def __init__(self, df: DataFrame, key: str, may_be_hot: bool = False) -> None:
        self._key = key
        self._may_be_hot = may_be_hot
        self._keys = SizeAwareLookup(df.select(key).distinct(), [key])
        self.is_small = self._keys.is_small
        self.is_empty = not self._keys.count

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join)."""
        if self.is_small:
            return self._keys.join(df, "left_semi")
        return self._join_exactly(self._sifted(df, passing=True), "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti join)."""
        if self.is_small:
            return self._keys.join(df, "left_anti")
        false_positives_df = self._join_exactly(
            self._sifted(df, passing=True), "left_anti"
        )
        return self._sifted(df, passing=False).unionByName(false_positives_df)

    def sift(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches using the Bloom filter.

        Only the filter is broadcast and ``df`` is not shuffled, regardless of the set's size. All
        rows with the same key go to the same output, and null is treated as a regular key.
        """
        if self.is_empty:
            return df.limit(0), df
        return self._sifted(df, passing=True), self._sifted(df, passing=False)

    def _join_exactly(self, df: DataFrame, how: str) -> DataFrame:
        if self._may_be_hot:
            return skew_join(df, self._keys.rows, [self._key], how)
        return df.join(self._keys.rows, self._key, how)

    def _sifted(self, df: DataFrame, passing: bool) -> DataFrame:
        word_index, mask = self._word_and_mask()
        probed_df = df.withColumn("_word", word_index).join(
            broadcast(self._filter), "_word", "left"
        )
        might_contain = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        return probed_df.where(might_contain if passing else ~might_contain).drop(
            "_word", "_bits"
        )

    @cached_property
    def _filter(self) -> DataFrame:
        word_index, mask = self._word_and_mask()
        keys_by_word = self._keys.rows.groupBy(word_index.alias("_word"))
        return checkpoint(keys_by_word.agg(bit_or(mask).alias("_bits")))

    def _word_and_mask(self) -> tuple[Column, Column]:
        """Return the key's word index and bit mask in the Bloom filter.

        All bits of a key are in one 64-bit word, so a probe needs only one lookup.
        """
        num_words = min(self._keys.count // KEYS_PER_WORD + 1, MOST_WORDS)
        key_hash = xxhash64(self._key)
        one = lit(1).cast("long")
        bit_positions = (
            shiftright(key_hash, 6 * n).bitwiseAND(63) for n in range(BITS_PER_KEY)
        )
        bit_masks = (
            call_function("shiftleft", one, pos.cast("int")) for pos in bit_positions
        )
        word_index = shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % num_words
        return word_index, reduce(Column.bitwiseOR, bit_masks)
