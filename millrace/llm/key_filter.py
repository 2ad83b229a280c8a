"""A size-bounded, single-hash Bloom filter that drops most rows before a selective join, with no false negatives."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, shiftright

from millrace.llm.arrays import mix64

_BITS_PER_KEY = 1024
# Caps the bitmap at 16 MiB. Over capacity, the false positive rate rises and the downstream join does more work.
_MAX_ADDRESS_BITS = 27


def _bit_positions(keys: np.ndarray, address_bits: int) -> np.ndarray:
    return (mix64(keys) >> (64 - address_bits)).view(np.int64)


@dataclass(frozen=True)
class KeyFilter:
    bitmap: Broadcast
    address_bits: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "KeyFilter":
        """Build a filter from the non-null values of an integer column."""
        keys = df.select(col(key).cast("long")).dropna()
        address_bits = min(
            (max(keys.count(), 1) * _BITS_PER_KEY).bit_length(), _MAX_ADDRESS_BITS
        )

        @arrow_udf("long")
        def compute_bit_positions(values: pa.Array) -> pa.Array:
            return pa.array(_bit_positions(values.to_numpy(), address_bits))

        set_bits = (
            keys.select(compute_bit_positions(key).alias("address"))
            .groupBy(shiftright("address", 6).alias("word"))
            .agg(expr("bit_or(shiftleft(1L, int(address % 64)))").alias("bits"))
            .toArrow()
        )
        bitmap_words = np.zeros(1 << (address_bits - 6), "<i8")
        bitmap_words[set_bits["word"].to_numpy()] = set_bits["bits"].to_numpy()
        return cls(
            df.sparkSession.sparkContext.broadcast(bitmap_words.view(np.uint8)),
            address_bits,
        )

    def passes(self, keys: np.ndarray) -> np.ndarray:
        positions = _bit_positions(keys, self.address_bits)
        return (
            self.bitmap.value[positions >> 3] >> (positions.astype(np.uint8) & 7) & 1
        ).view(bool)

    def condition(self, key: str) -> Column:
        """Return a predicate that applies `passes` to the `key` column. Null keys are rejected."""

        @arrow_udf("boolean")
        def might_contain(keys: pa.Array) -> pa.Array:
            return pa.array(self.passes(keys.fill_null(0).to_numpy()))

        return col(key).isNotNull() & might_contain(col(key).cast("long"))
