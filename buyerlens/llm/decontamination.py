"""Detect benchmark contamination in a corpus, including items whose numbers, names or units were changed.

Items and documents are tokenized both verbatim and as templates, and the windows of both representations are joined by
hash. Template windows that match an item at the same relative offset form an alignment, which counts only if its slot
values are consistent. A fixed-size Bloom filter drops non-matching windows before the join, so a clean corpus needs
almost no shuffle.
"""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, lit, size, struct

from buyerlens.llm import arrays
from buyerlens.llm.alignments import summarize_leaks
from buyerlens.llm.bloom import SlicedBloomFilter, build_bloom_filter
from buyerlens.llm.documents import (
    DOC_ID,
    ROW_KEY,
    ROW_KEY_TYPE,
    TEXT,
    doc_id,
    map_text_batches,
    row_key,
    sanitize_text,
    drop_rejected,
)
from buyerlens.llm.storage import materialize
from buyerlens.llm.templates import hash_tokens_and_templates

ITEM_ID = "item_id"

# Window size, minimum passage length for a leak (Brown et al., 2020), and minimum benchmark item length.
WINDOW_TOKENS = 8
MIN_PASSAGE_TOKENS = 13
MIN_ITEM_TOKENS = 5

_WINDOW_SCHEMA = (
    "key long, verbatim boolean, place long, start long, end long, fillings array<long>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_passage_tokens: int = MIN_PASSAGE_TOKENS,
    address_bits: int = 24,
) -> DataFrame:
    """Check every document against all items (``item_id``, ``text``) of a benchmark.

    A leak is a run of ``min_passage_tokens`` matching tokens or slots, or a whole item if that is shorter. Returns one
    row per input row with ``doc_id``, ``contaminated``, ``leaked_tokens``, ``reparameterised`` (whether some tokens
    match only as a template), and ``item_ids``. A window shared by several items is attributed to the shortest, with
    ties broken by smallest ID. If those items disagree on which slots repeat a value, any slot values are accepted.
    The Bloom filter size, 2^``address_bits`` bytes, affects only performance.

    Null and empty documents are clean, as are all documents if the benchmark is empty. Items under ``MIN_ITEM_TOKENS``
    tokens are too short to indicate a leak and are ignored. Items with a null ID are matched but not listed. Null and
    duplicate document IDs pass through, and each row is evaluated on its own text. Other columns are ignored. Texts
    are never truncated, and empty input returns no rows.
    """
    leaks = _find_leaks(docs, benchmark, min_passage_tokens, address_bits)
    result = docs.select(doc_id(), row_key()).join(leaks, ROW_KEY, "left")
    result = result.fillna(
        {"contaminated": False, "leaked_tokens": 0, "reparameterised": False}
    )
    item_ids = coalesce("item_ids", array()).alias("item_ids")
    return result.select(
        DOC_ID, "contaminated", "leaked_tokens", "reparameterised", item_ids
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_passage_tokens: int = MIN_PASSAGE_TOKENS,
    address_bits: int = 24,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags, preserving all columns."""
    return drop_rejected(
        docs, _find_leaks(docs, benchmark, min_passage_tokens, address_bits)
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_passage_tokens: int, address_bits: int
) -> DataFrame:
    if min_passage_tokens < WINDOW_TOKENS:
        raise ValueError(f"min_passage must be at least {WINDOW_TOKENS}")
    items = benchmark.select(col(ITEM_ID).cast("long").alias(ITEM_ID), sanitize_text())
    windows = map_text_batches(
        items,
        _item_windows,
        f"{ITEM_ID} long, tokens long, echoes long, {_WINDOW_SCHEMA}",
    )
    # Deduplicate by join key so that a phrase shared by many items and many documents doesn't explode the join.
    shortest_item = F.min(struct("tokens", ITEM_ID, "place", "fillings")).alias("item")
    index = materialize(
        windows.groupBy("key").agg(
            shortest_item, (F.min("echoes") == F.max("echoes")).alias("binding")
        )
    )
    widths = {WINDOW_TOKENS, *index.agg(collect_set(size("item.fillings"))).first()[0]}
    bloom_broadcast = docs.sparkSession.sparkContext.broadcast(
        build_bloom_filter(index.withColumn("slice", lit(0)), 1, address_bits)
    )

    def find_candidates(batch: pa.RecordBatch) -> pa.Table:
        return _document_windows(batch, widths, bloom_broadcast.value)

    candidates = map_text_batches(
        docs.select(row_key(), sanitize_text()),
        find_candidates,
        f"{ROW_KEY} {ROW_KEY_TYPE}, {_WINDOW_SCHEMA}",
    )
    matches = materialize(candidates.distinct().join(index, "key").drop("key"))
    return materialize(summarize_leaks(matches, min_passage_tokens)).withColumn(
        "contaminated", lit(True)
    )


def _item_windows(batch: pa.RecordBatch) -> pa.Table:
    tables = []
    for tokenized in hash_tokens_and_templates(batch[TEXT]):
        token_counts = np.diff(tokenized.offsets)
        slot_repeats = tokenized.echoes()
        for width in range(MIN_ITEM_TOKENS, WINDOW_TOKENS + 1):
            starts, hashes = tokenized.windows(width)
            rows, windows = tokenized.describe(starts, hashes, width)
            repeat_hashes = arrays.window_hashes(slot_repeats, width)[starts].view(
                np.int64
            )
            table = pa.table(
                {
                    ITEM_ID: batch[ITEM_ID].take(rows),
                    "tokens": token_counts[rows],
                    "echoes": repeat_hashes,
                    **windows,
                }
            )
            tables.append(
                table.filter(np.minimum(token_counts[rows], WINDOW_TOKENS) == width)
            )
    return pa.concat_tables(tables)


def _document_windows(
    batch: pa.RecordBatch, widths: set[int], bloom_filter: SlicedBloomFilter
) -> pa.Table:
    tables = []
    for tokenized, width in product(hash_tokens_and_templates(batch[TEXT]), widths):
        starts, hashes = tokenized.windows(width)
        candidates = np.flatnonzero(bloom_filter.masks(hashes))
        rows, windows = tokenized.describe(
            starts[candidates], hashes[candidates], width
        )
        tables.append(pa.table({ROW_KEY: batch[ROW_KEY].take(rows), **windows}))
    return pa.concat_tables(tables)
