"""Bit-sliced Bloom filters: one filter per slice, laid out so that a single probe checks all slices."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bit_or, col, explode, expr, shiftright

MAX_FILTER_BYTES = 128 << 20

# Bit offset of each probe's address within a 64-bit key.
_PROBE_SHIFTS = (0, 19, 37)


@dataclass(frozen=True)
class SlicedBloomFilter:
    """A bit-sliced Bloom filter. Each row of ``cells`` is a bitmask of slices, least significant bit first."""

    cells: np.ndarray

    def masks(self, keys: np.ndarray) -> np.ndarray:
        """Return a bitmask of the slices that may contain each key. False positives are possible."""
        addresses = (
            keys.view(np.int64) >> shift & (len(self.cells) - 1)
            for shift in _PROBE_SHIFTS
        )
        return np.bitwise_and.reduce(
            [self.cells.take(address, axis=0) for address in addresses]
        )

    def false_positive_rate(self, slice_index: int) -> float:
        return float(slice_bits(self.cells, slice_index).mean()) ** len(_PROBE_SHIFTS)


def slice_bits(masks: np.ndarray, slice_index: int) -> np.ndarray:
    return masks[:, slice_index // 8] >> slice_index % 8 & 1


def build_bloom_filter(
    entries: DataFrame, slices: int, address_bits: int
) -> SlicedBloomFilter:
    """Build a filter from any number of ``entries``, each with a 64-bit hash ``key`` and a ``slice`` index.

    Bits are aggregated in Spark, so the data collected is bounded by the filter size, capped at ``MAX_FILTER_BYTES``.
    """
    cell_bytes = max(-(-slices // 8), 1)
    if not 8 <= cell_bytes << address_bits <= MAX_FILTER_BYTES or address_bits < 3:
        raise ValueError(
            f"{slices} slices of 2^{address_bits} bits must take from 8 to {MAX_FILTER_BYTES} bytes"
        )
    addresses = [
        shiftright("key", shift).bitwiseAND((1 << address_bits) - 1)
        for shift in _PROBE_SHIFTS
    ]
    bits = entries.select(
        explode(
            array(*(cell * cell_bytes * 8 + col("slice") for cell in addresses))
        ).alias("bit")
    )
    merged = (
        bits.groupBy(shiftright("bit", 6))
        .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")))
        .toArrow()
    )
    words = np.zeros((cell_bytes << address_bits) // 8, "<i8")
    words[merged[0].to_numpy()] = merged[1].to_numpy()
    return SlicedBloomFilter(words.view(np.uint8).reshape(-1, cell_bytes))
