"""Remove passages that appear in an earlier document, using a sharded suffix array (Lee et al., ACL 2022).

A *window* is the substring of ``min_bytes`` bytes at a given position. Its *anchor* (minimizer) is the minimum hash of
its substrings of half that length, so identical windows have the same anchor and adjacent windows usually share one.

1. Count anchors across the corpus. A window whose anchor occurs once has no duplicate and is not shuffled.
2. Shard the remaining windows by anchor, grouping adjacent windows into a *fragment* and deduplicating fragments within
   each block. With many blocks, common fragments are also pre-aggregated across blocks. Windows with a heavily skewed
   anchor are sharded individually by a hash of their full content.
3. Sort the suffixes of each shard's fragments, which makes identical windows adjacent. Flag every occurrence except
   those with the smallest document id.
4. Remove the flagged windows from each block.

Hashes only determine where bytes are compared, so the result is exact.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from buyerlens.llm import arrays
from buyerlens.llm.arrays import counts_to_offsets, ranges, run_start_mask, mix64
from buyerlens.llm.blocks import (
    BLOCK,
    BLOCK_BYTES,
    SHARD,
    Block,
    partition_into_blocks,
    read_totals,
    assign_shards,
)
from buyerlens.llm.documents import DOC_ID, TEXT, doc_id
from buyerlens.llm.storage import materialize
from buyerlens.llm.suffix_array import prefix_change_mask, sort_suffixes
from buyerlens.llm.words import hash_strings
from buyerlens.operators.joins import lookup_join, union_all

MIN_PASSAGE_BYTES = 16

# A fragment's repeat mask is a 64-bit integer with one bit per window.
_WINDOWS_PER_FRAGMENT = 64
# Fragments overlap, so a fully duplicated corpus shuffles several times its own size.
_SHARDS_PER_BLOCK = 4
# Caps how many fragments, beyond ``common_anchor``, a single anchor can send to one shard.
_COMMON_ANCHOR_THRESHOLD = 1 << 16
_NULL_ID_SENTINEL = np.iinfo(np.int64).max
_BYTE_HASHES = mix64(mix64(np.arange(1, 257, dtype=np.uint64)))

_BLOCK_SCHEMA = f"{DOC_ID} array<long>, n_bytes array<long>, data binary"
_FRAGMENT_SCHEMA = f"{SHARD} long, {BLOCK} long, fragment long, owner long, data binary, common boolean"
_REPEAT_MASK_SCHEMA = f"{BLOCK} long, fragment long, repeats long"
_RESULT_SCHEMA = f"{DOC_ID} long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = BLOCK_BYTES,
    common_anchor: int = 4096,
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8 length of the text), the maximal ``removed`` byte
    ranges (end exclusive) and the ``kept`` bytes. A range may split a character; use ``make_valid_utf8`` to convert the
    remaining bytes back to text.

    Substrings are matched against the original input and never span documents. Null text is treated as empty. Rows with
    the same id are not deduplicated against each other, and null ids sort last. Other columns are ignored.
    ``block_bytes`` and ``common_anchor`` (the count above which an anchor's fragments are pre-aggregated or
    redistributed) don't affect the result. Texts are never truncated, and empty input returns no rows.
    """
    if min_bytes < MIN_PASSAGE_BYTES:
        raise ValueError(f"min_bytes must be at least {MIN_PASSAGE_BYTES}")
    text = coalesce(col(TEXT).cast("binary"), lit(b"")).alias(TEXT)
    blocks = partition_into_blocks(
        docs.select(doc_id(), text), _concatenate, _BLOCK_SCHEMA, block_bytes
    )
    num_shards = blocks.count * _SHARDS_PER_BLOCK
    # A window is shuffled once per block regardless, so redistributing only helps well above the block count.
    build_candidates = partial(
        _CandidateWindows,
        min_bytes,
        common_anchor,
        common_anchor + min(num_shards, _COMMON_ANCHOR_THRESHOLD),
    )

    anchor_counts = blocks.tally(
        lambda block, _: np.unique(
            _BlockTexts(block).runs(min_bytes).anchor, return_counts=True
        )
    )
    fragments = blocks.apply(
        lambda block, side_input: build_candidates(block, side_input).fragments(
            num_shards
        ),
        anchor_counts,
        _FRAGMENT_SCHEMA,
    )
    if blocks.count > common_anchor:
        fragments = materialize(fragments)
        rare = fragments.filter("not common")
        common = fragments.filter("common")
        repeat_masks = [
            _find_repeats(rare, min_bytes),
            _find_repeats_preaggregated(common, min_bytes),
        ]
    else:
        repeat_masks = [_find_repeats(fragments, min_bytes)]
    return blocks.apply(
        lambda block, side_input: build_candidates(block, side_input).cut(),
        union_all([anchor_counts, *repeat_masks]),
        _RESULT_SCHEMA,
    )


def _find_repeats(fragments: DataFrame, width: int) -> DataFrame:
    return (
        fragments.drop("common")
        .groupBy(SHARD)
        .applyInArrow(
            lambda shard: _find_shard_repeats(shard, width), _REPEAT_MASK_SCHEMA
        )
    )


def _find_repeats_preaggregated(fragments: DataFrame, width: int) -> DataFrame:
    """Like ``_find_repeats``, but deduplicate fragments before sharding, keeping one with the smallest document id."""
    first = F.min(struct("owner", BLOCK, "fragment", SHARD)).alias("first")
    deduplicated = materialize(
        fragments.groupBy("data").agg(first).select("data", "first.*")
    )
    with_masks = deduplicated.join(
        _find_repeats(deduplicated, width), [BLOCK, "fragment"], "left"
    )
    joined = lookup_join(
        fragments,
        with_masks.select("data", col("owner").alias("first_owner"), "repeats"),
        "data",
    )
    repeat_mask = (
        when(col("owner") > col("first_owner"), -1)
        .otherwise(col("repeats"))
        .alias("repeats")
    )
    return joined.select(BLOCK, "fragment", repeat_mask).dropna()


def _concatenate(documents: pa.Table) -> dict[str, pa.Array | bytes]:
    data, offsets = arrays.strings_to_bytes(documents[TEXT].combine_chunks())
    return {
        DOC_ID: documents[DOC_ID].combine_chunks(),
        "n_bytes": pa.array(np.diff(offsets)),
        "data": data.tobytes(),
    }


@dataclass(frozen=True)
class _Runs:
    """Runs of adjacent windows that share an anchor. ``owner`` is the id of the document containing each run."""

    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    owner: np.ndarray

    def take(self, selection: np.ndarray) -> "_Runs":
        return _Runs(
            self.start[selection],
            self.windows[selection],
            self.anchor[selection],
            self.owner[selection],
        )

    def divided(self, max_windows: np.ndarray) -> tuple["_Runs", np.ndarray]:
        """Split each run into parts of at most ``max_windows`` windows. Return the parts and their run indices."""
        part_counts = -(-self.windows // max_windows)
        run_indices = arrays.owners(part_counts)
        parts = self.take(run_indices)
        part_offsets = ranges(0, part_counts) * max_windows[run_indices]
        window_counts = np.minimum(
            parts.windows - part_offsets, max_windows[run_indices]
        )
        return (
            replace(parts, start=parts.start + part_offsets, windows=window_counts),
            run_indices,
        )


class _BlockTexts:
    """The documents of a materialized block."""

    def __init__(self, block: Block):
        self.ids = block[DOC_ID].values
        self.offsets = counts_to_offsets(block["n_bytes"].values.to_numpy())
        self.data = np.frombuffer(block["data"].as_buffer(), np.uint8)

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def runs(self, width: int) -> _Runs:
        """Return all windows that don't cross a document boundary, grouped into runs."""
        hashes = _sliding_reduce(_BYTE_HASHES[self.data], width // 2, _combine_hashes)
        anchors = _sliding_reduce(
            hashes,
            width - width // 2 + 1,
            lambda left, right, _: np.minimum(left, right),
        )
        is_run_start = run_start_mask(anchors)
        is_run_start[self.offsets[self.offsets < len(is_run_start)]] = True
        starts = np.flatnonzero(is_run_start)
        doc_indices = self.document_at(starts)
        ends = np.minimum(
            np.append(starts[1:], len(is_run_start)),
            self.offsets[doc_indices + 1] - width + 1,
        )
        owner_ids = self.ids.fill_null(_NULL_ID_SENTINEL).to_numpy()[doc_indices]
        runs = _Runs(starts, ends - starts, mix64(anchors[starts]), owner_ids).take(
            ends > starts
        )
        return runs.divided(np.full(len(runs.start), _WINDOWS_PER_FRAGMENT))[0]

    def strings(self, runs: _Runs, width: int) -> pa.Array:
        """Return each run's bytes as an Arrow binary view (length, 4-byte prefix, buffer, offset) into the block."""
        views = np.zeros((len(runs.start), 4), np.int32)
        views[:, 0], views[:, 3] = runs.windows + width - 1, runs.start
        views[:, 1:2] = self.data[runs.start[:, None] + np.arange(4)].view(np.int32)
        return pa.Array.from_buffers(
            pa.binary_view(),
            len(views),
            [None, pa.py_buffer(views), pa.py_buffer(self.data)],
        )

    def without_windows(self, starts: np.ndarray, width: int) -> pa.Table:
        """Remove the windows at ``starts``, which must be sorted ascending, and return the result rows."""
        doc_indices = self.document_at(starts)
        is_span_start = run_start_mask(doc_indices) | (
            np.diff(starts, prepend=0) > width
        )
        span_starts = starts[is_span_start]
        span_ends = starts[np.roll(is_span_start, -1)] + width
        doc_indices = doc_indices[is_span_start]
        span_counts = np.bincount(doc_indices, minlength=len(self.ids))
        doc_sizes = np.diff(self.offsets)
        segment_lengths = np.diff(
            np.column_stack([span_starts, span_ends]).ravel(),
            prepend=0,
            append=len(self.data),
        )
        kept_bytes = self.data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        kept_sizes = doc_sizes - arrays.segment_sums(
            span_ends - span_starts, counts_to_offsets(span_counts)
        )
        spans = arrays.struct_array(
            start=span_starts - self.offsets[doc_indices],
            end=span_ends - self.offsets[doc_indices],
        )
        return pa.table(
            {
                DOC_ID: self.ids,
                "n_bytes": doc_sizes,
                "removed": arrays.list_array(spans, span_counts),
                "kept": arrays.binary_array(kept_bytes, counts_to_offsets(kept_sizes)),
            }
        )


class _DistinctRuns:
    """Runs deduplicated by content, each with the smallest document id among its duplicates."""

    def __init__(self, texts: _BlockTexts, runs: _Runs, width: int):
        encoded = texts.strings(runs, width).dictionary_encode()
        self.strings = encoded.dictionary
        self._number = encoded.indices.to_numpy()
        representatives = np.empty(len(self.strings), np.int64)
        representatives[self._number] = np.arange(len(self._number))
        self.runs = replace(
            runs.take(representatives),
            owner=_min_owner_by_group(runs.owner, self._number, len(representatives)),
        )
        self._outranked = runs.owner > self.runs.owner[self._number]

    def hand_back(self, repeat_masks: np.ndarray) -> np.ndarray:
        """Map repeat masks back to the original runs. Runs with a duplicate under a smaller id get all bits set."""
        return np.where(self._outranked, -1, repeat_masks[self._number])


class _CandidateWindows:
    """A block's candidate duplicate windows. Computed twice: once to emit fragments and once to remove repeats."""

    def __init__(
        self,
        width: int,
        common: int,
        skew_threshold: int,
        block: Block,
        side_input: pa.Table,
    ):
        self._width = width
        self._block = block[BLOCK].as_py()
        self._notes = side_input
        self._texts = _BlockTexts(block)
        runs = self._texts.runs(width)
        anchors, anchor_indices = np.unique(runs.anchor, return_inverse=True)
        (anchor_counts,) = read_totals(
            side_input.filter(pc.is_valid(side_input["packed"])), kinds=1
        ).sums
        self._common = anchors[anchor_counts > common]
        self._spread = anchors[anchor_counts > skew_threshold]
        self._runs = runs.take(anchor_counts[anchor_indices] > 1)
        self._merged = _DistinctRuns(self._texts, self._runs, width)
        max_windows = np.where(
            np.isin(self._merged.runs.anchor, self._spread), 1, _WINDOWS_PER_FRAGMENT
        )
        self._parts, self._source = self._merged.runs.divided(max_windows)
        self._fragments = _DistinctRuns(self._texts, self._parts, width)

    def fragments(self, num_shards: int) -> pa.Table:
        runs = self._fragments.runs
        data = self._fragments.strings.cast(pa.binary())
        shard_keys = runs.anchor.copy()
        is_skewed = np.isin(runs.anchor, self._spread)
        shard_keys[is_skewed] = hash_strings(data.filter(is_skewed))
        return pa.table(
            {
                SHARD: assign_shards(shard_keys, num_shards),
                BLOCK: np.full(len(data), self._block),
                "fragment": np.arange(len(data)),
                "owner": runs.owner,
                "data": data,
                "common": np.isin(runs.anchor, self._common),
            }
        )

    def cut(self) -> pa.Table:
        mask_rows = self._notes.filter(pc.is_valid(self._notes["fragment"]))
        fragment_masks = np.zeros(len(self._fragments.strings), np.int64)
        fragment_masks[mask_rows["fragment"].to_numpy()] = mask_rows[
            "repeats"
        ].to_numpy()
        part_masks = self._fragments.hand_back(fragment_masks)
        part_masks[self._parts.windows == 1] &= 1
        merged_masks = np.zeros(len(self._merged.strings), np.int64)
        shifts = self._parts.start - self._merged.runs.start[self._source]
        np.bitwise_or.at(merged_masks, self._source, part_masks << shifts)

        run_masks = self._merged.hand_back(merged_masks)
        bits = np.unpackbits(run_masks.view(np.uint8), bitorder="little").reshape(
            -1, _WINDOWS_PER_FRAGMENT
        )
        run_indices, window_offsets = np.nonzero(
            bits & (np.arange(_WINDOWS_PER_FRAGMENT) < self._runs.windows[:, None])
        )
        return self._texts.without_windows(
            self._runs.start[run_indices] + window_offsets, self._width
        )


def _find_shard_repeats(shard: pa.Table, width: int) -> pa.Table:
    """Return repeat masks for a shard's fragments, setting a bit for each window also found under a smaller id."""
    encoded = shard["data"].combine_chunks().dictionary_encode()
    fragment_codes = encoded.indices.to_numpy()
    owner_ids = shard["owner"].to_numpy()
    data, offsets = arrays.strings_to_bytes(encoded.dictionary)
    window_counts = np.diff(offsets) - width + 1

    window_by_position = np.full(len(data), -1, np.int32)
    window_by_position[ranges(offsets[:-1], window_counts)] = np.arange(
        window_counts.sum()
    )
    suffixes = sort_suffixes(data, width)
    suffixes = suffixes[window_by_position[suffixes] >= 0]
    group_by_window = np.empty(len(suffixes), np.int64)
    group_by_window[window_by_position[suffixes]] = (
        np.cumsum(prefix_change_mask(data, suffixes, width)) - 1
    )

    windows_per_row = window_counts[fragment_codes]
    group_ids = group_by_window[
        ranges(counts_to_offsets(window_counts)[fragment_codes], windows_per_row)
    ]
    window_owner_ids = np.repeat(owner_ids, windows_per_row)
    is_repeat = (
        window_owner_ids
        > _min_owner_by_group(window_owner_ids, group_ids, len(suffixes))[group_ids]
    )
    repeat_masks = np.bitwise_or.reduceat(
        is_repeat.astype(np.int64) << ranges(0, windows_per_row),
        counts_to_offsets(windows_per_row)[:-1],
    )
    return pa.table(
        {BLOCK: shard[BLOCK], "fragment": shard["fragment"], "repeats": repeat_masks}
    ).filter(repeat_masks != 0)


def _min_owner_by_group(
    owner_ids: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    min_owner_ids = np.full(num_groups, _NULL_ID_SENTINEL)
    np.minimum.at(min_owner_ids, group_ids, owner_ids)
    return min_owner_ids


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each window of ``width`` values by combining spans of doubling length; the last two may overlap."""
    span_length = 1
    while span_length < width:
        step = min(span_length, width - span_length)
        values = combine(values[:-step], values[step:], span_length)
        span_length += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
    combined = left * np.uint64(pow(int(arrays.GOLDEN_RATIO_64), length, 1 << 64))
    combined += right
    return combined
