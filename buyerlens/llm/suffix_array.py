"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007), for the bytes of one shard."""

import numpy as np

from buyerlens.llm.arrays import run_start_mask

Q = 8

# Buckets are refined in batches of about this many suffixes. Later batches use the pointers updated by earlier ones.
_BATCH_SIZE = 1 << 15


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first ``depth`` bytes (zero-padded).

    Suffixes are first bucketed by their leading q-gram, and each points to the first position of its bucket. A bucket
    whose suffixes share a d-byte prefix is sorted by the pointers at offset d. Each sub-bucket's common prefix then
    grows by that of the bucket pointed to, so every refinement builds on the previous ones.
    """
    size = len(data)
    qgrams = _q_grams(data)
    suffix_array = np.argsort(qgrams)
    is_bucket_start = run_start_mask(qgrams[suffix_array])
    # The extra entry is a sentinel for all positions past the end.
    pointers = np.zeros(size + 1, np.int32)
    prefix_lengths = np.full(size + 1, Q, np.int32)
    pointers[suffix_array] = _group_ranks(
        is_bucket_start, np.arange(size, dtype=np.int32)
    )
    prefix_lengths[size] = depth

    def refine_buckets(positions: np.ndarray) -> np.ndarray:
        suffixes = suffix_array[positions]
        offset_suffixes = np.minimum(suffixes + prefix_lengths[suffixes], size)
        sort_keys = (
            pointers[suffixes].astype(np.int64) << 32 | pointers[offset_suffixes]
        )
        sort_order = np.argsort(sort_keys)
        suffixes = suffixes[sort_order]
        is_sub_bucket_start = run_start_mask(sort_keys[sort_order])
        suffix_array[positions] = suffixes
        prefix_lengths[suffixes] += prefix_lengths[offset_suffixes[sort_order]]
        pointers[suffixes] = _group_ranks(is_sub_bucket_start, positions)
        return positions[
            _non_singleton_mask(is_sub_bucket_start)
            & (prefix_lengths[suffixes] < depth)
        ]

    pending = np.flatnonzero(_non_singleton_mask(is_bucket_start))
    while len(pending):
        bucket_starts = np.flatnonzero(run_start_mask(pointers[suffix_array[pending]]))
        batch_starts = bucket_starts[run_start_mask(bucket_starts // _BATCH_SIZE)]
        pending = np.concatenate(
            [
                refine_buckets(positions)
                for positions in np.split(pending, batch_starts[1:])
            ]
        )
    return suffix_array


def prefix_change_mask(
    data: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Flag each suffix whose first ``length`` bytes differ from the previous suffix's. Requires ``length >= Q``."""
    qgrams = _q_grams(data)
    matching_indices = np.flatnonzero(~run_start_mask(qgrams[suffixes]))
    for offset in (*range(Q, length - Q, Q), length - Q):
        matching_indices = matching_indices[
            qgrams[suffixes[matching_indices] + offset]
            == qgrams[suffixes[matching_indices - 1] + offset]
        ]
    prefix_changed = np.ones(len(suffixes), bool)
    prefix_changed[matching_indices] = False
    return prefix_changed


def _q_grams(data: np.ndarray) -> np.ndarray:
    """Pack the Q bytes at each position into an integer that preserves their lexicographic order."""
    padded = np.append(data, np.zeros(Q, np.uint8))
    return np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)


def _group_ranks(is_group_start: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.where(is_group_start, positions, 0)) + 1


def _non_singleton_mask(is_group_start: np.ndarray) -> np.ndarray:
    return ~(is_group_start & np.append(is_group_start[1:], True))
