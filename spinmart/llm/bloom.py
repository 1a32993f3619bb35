"""A Bloom filter stored as a small table, used to prefilter a large table before a shuffle join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinmart.storage.scratch import materialize

# Caps the broadcast size. Excess keys add false positives but never cause false negatives.
MOST_WORDS = 2**21

_KEYS_PER_WORD = 4


class BloomFilter:
    """Blocked Bloom filter that sets four bits of one 64-bit word per `key` value in `keys`."""

    def __init__(self, keys: DataFrame, key: str):
        self._key = key
        self._size = min(keys.count() // _KEYS_PER_WORD + 1, MOST_WORDS)
        words = keys.groupBy(self._word().alias("_word")).agg(
            F.bit_or(self._bits()).alias("_bits")
        )
        self._words = materialize(words, "bloom")

    def _word(self) -> Column:
        return F.pmod(F.shiftright(F.xxhash64(self._key), 24), F.lit(self._size))

    def _bits(self) -> Column:
        positions = (
            f"int(shiftright(xxhash64(`{self._key}`), {6 * k}) & 63)" for k in range(4)
        )
        return F.expr(
            " | ".join(f"shiftleft(1L, {position})" for position in positions)
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows whose `key` may be in the filter and definite non-matches."""
        probed_df = df.join(
            F.broadcast(self._words), self._word() == F.col("_word"), "left"
        )
        might_match = F.col("_bits").bitwiseAND(self._bits()).eqNullSafe(self._bits())
        candidates_df = probed_df.filter(might_match)
        unmatched_df = probed_df.filter(~might_match)
        return candidates_df.select(df.columns), unmatched_df.select(df.columns)
