"""Array helpers for the work inside a task. Many short lists are held as one flat array plus offsets."""

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio: an odd multiplier that spreads nearby values far apart.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where lists of these sizes start when laid end to end, followed by where the last one ends."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``count`` consecutive numbers from each ``start``, end to end."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def owners(counts: np.ndarray) -> np.ndarray:
    """For each element of lists of these sizes, the number of its list."""
    return np.repeat(np.arange(len(counts)), counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each list of integers; 0 for an empty one."""
    return np.diff(counts_to_offsets(values)[offsets])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    heads = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=heads[1:])
    return heads


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values, after which any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(29))


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` symbols from each position that has as many left."""
    count = max(len(symbols) - width + 1, 0)
    hashes = np.full(count, width, np.uint64)
    for shift in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes += symbols[shift : shift + count]
    return mix64(hashes)


def strings_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings without nulls, end to end, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The elements of ``data`` between neighbouring offsets, each stretch as one binary value."""
    bounds = (offsets * data.itemsize).astype(np.int64)
    values = pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )
    return values.cast(pa.binary())


def list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
