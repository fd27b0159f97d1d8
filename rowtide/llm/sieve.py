"""Filter wide rows by a set of keys without shuffling rows that cannot match."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 2**20
KEYS_PER_WORD = 4
MAX_KEYS = 24 * MAX_WORDS


class BloomFilteredKeySet:
    """A key set with a Bloom prefilter, built from a materialized single-column DataFrame.

    The filter is a table of at most `MAX_WORDS` 64-bit words, which bounds the broadcast size. More
    than `max_keys` keys would saturate it, so all rows then fall back to a regular shuffle join.
    The results are the same either way. Null keys never match.
    """

    def __init__(self, keys: DataFrame, max_keys: int = MAX_KEYS) -> None:
        self._key, self._word, self._bits = (f"_{uuid.uuid4().hex}" for _ in range(3))
        self._keys = keys.toDF(self._key)
        self._type = keys.schema[0].dataType
        self.n_keys = keys.count()
        self._is_full = self.n_keys > max_keys
        self._n_words = min(MAX_WORDS, self.n_keys // KEYS_PER_WORD + 1)

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows whose key may be in the set and rows whose key definitely is not."""
        if self._is_full:
            return df, df.limit(0)
        if not self.n_keys:
            return df.limit(0), df
        word, mask = self._place(self._key)
        words = self._keys.groupBy(word.alias(self._word)).agg(
            F.bit_or(mask).alias(self._bits)
        )
        word, mask = self._place(key)
        may_match = (word == F.col(self._word)) & (
            F.col(self._bits).bitwiseAND(mask) == mask
        )
        bloom_df = F.broadcast(words)
        return df.join(bloom_df, may_match, "left_semi"), df.join(
            bloom_df, may_match, "left_anti"
        )

    def narrow(self, df: DataFrame, key: str) -> DataFrame:
        """Prefilter `df` for an exact join, keeping all matches and possibly false positives."""
        return self.split(df, key)[0]

    def remove_from(self, df: DataFrame, key: str) -> DataFrame:
        """Return exactly the rows whose key is not in the set (an anti join)."""
        candidates, unmatched = self.split(df, key)
        return unmatched.union(
            candidates.join(self._keys, F.col(key) == F.col(self._key), "left_anti")
        )

    def _place(self, key: str) -> tuple[Column, Column]:
        """Return the key's word index in the filter and the mask of its four bits in that word."""
        digest = F.xxhash64(F.col(key).cast(self._type))
        one = F.lit(1).cast("bigint")
        positions = (
            F.shiftright(digest, shift).bitwiseAND(63) for shift in (40, 46, 52, 58)
        )
        bits = (
            F.call_function("shiftleft", one, position.cast("int"))
            for position in positions
        )
        return F.pmod(digest, self._n_words), reduce(lambda a, b: a.bitwiseOR(b), bits)
