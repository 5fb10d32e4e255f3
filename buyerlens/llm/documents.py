"""Shared helpers for reading document tables and passing their text to Python UDFs.

A document table has an integer ``doc_id`` and a ``text`` column. Null text is treated as empty, and invalid UTF-8 is
replaced with U+FFFD. IDs may be null or duplicated, so rows are keyed by ID and text hash.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from buyerlens.functions.columns import ColumnOrName, column, make_unique_name
from buyerlens.llm.arrays import counts_to_offsets, run_start_mask
from buyerlens.shipping import ship_library

DOC_ID = "doc_id"
TEXT = "text"
ROW_KEY = "row_key"
ROW_KEY_TYPE = f"struct<{DOC_ID}: long, text_hash: long>"

# Limit the text per batch, because vectorized code needs dozens of bytes of memory per byte of text.
BATCH_BYTES = 2 << 20


def doc_id() -> Column:
    return col(DOC_ID).cast("long").alias(DOC_ID)


def sanitize_text(text: ColumnOrName = TEXT) -> Column:
    return make_valid_utf8(coalesce(column(text).cast("string"), lit(""))).alias(TEXT)


def row_key() -> Column:
    """Build a null-safe join key from the document ID and text hash."""
    # Match the stored key's type exactly, so a join casts neither side and the next step can reuse its partitioning.
    return struct(doc_id(), xxhash64(sanitize_text())).cast(ROW_KEY_TYPE).alias(ROW_KEY)


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``row_key`` is in ``rejected``, preserving all columns."""
    key_name = make_unique_name(ROW_KEY, docs.columns)
    return docs.join(
        rejected.select(col(ROW_KEY).alias(key_name)),
        row_key() == col(key_name),
        "left_anti",
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document is in ``fold``, based on the CRC-32 of its ID as a string. Null IDs are in no fold."""
    return (crc32(col(DOC_ID).cast("string")) % num_folds).eqNullSafe(fold)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: ColumnOrName = TEXT
) -> Column:
    """Apply ``func`` as an Arrow UDF to batches of whole texts, returning one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in _batch_slices(texts, BATCH_BYTES)]
        )
        release_memory()
        return values

    ship_library(SparkSession.active())
    return arrow_udf(apply, return_type)(sanitize_text(text))


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.Table],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Map ``func`` over Arrow batches of ``df``. The ``text`` column must come from ``sanitize_text``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _batch_slices(batch[TEXT], batch_bytes):
                yield from func(batch[row_slice]).to_batches()
        release_memory()

    ship_library(df.sparkSession)
    return df.mapInArrow(apply, schema)


def release_memory() -> None:
    """Release unused memory to the OS. Spark reuses Python workers, which would otherwise retain their peak memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _batch_slices(texts: pa.Array, batch_bytes: int) -> list[slice]:
    """Split ``texts`` into slices that exceed ``batch_bytes`` by at most the size of their last text."""
    starts = counts_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = [
        *np.flatnonzero(run_start_mask(starts // batch_bytes)).tolist(),
        len(texts),
    ]
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]
