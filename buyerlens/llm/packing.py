"""Packs documents into training sequences by power-of-two decomposition (Pouransari et al., NeurIPS 2024).

A 1,300-token document is split into sequences of 1,024, 256, 16 and 4 tokens. Sequences are bucketed by length, and
each training batch is sampled from a single bucket, so no padding is needed and no sequence spans two documents.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, crc32, lit, pmod, shiftleft, xxhash64

from buyerlens.llm.arrays import binary_array, counts_to_offsets
from buyerlens.llm.documents import (
    DOC_ID,
    TEXT,
    doc_id,
    map_text_batches,
    sanitize_text,
)
from buyerlens.llm.token_ids import load_encoder
from buyerlens.sources.parquet import create_parquet_writer

# A sequence id encodes the bucket, the shard within that bucket and the row number within that shard.
_SHARD_BITS = 20
_NUMBER_BITS = 36

# Each distinct word is encoded once per batch, so larger batches are more efficient.
_BATCH_BYTES = 8 << 20

_CHUNK_SCHEMA = f"{DOC_ID} long, start long, length long, doc_tokens long, ids binary"


def pack_documents(
    docs: DataFrame, tokenizer_file: str, max_length: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the tokens into power-of-two chunks, longest first.

    ``tokenizer_file`` is the path of a Hugging Face ``tokenizers`` file on the driver. Returns one row per chunk:

    - ``doc_id``, the chunk's token offset (``start``), its ``length`` and the document's token count (``doc_tokens``);
    - the token ``ids`` as little-endian uint32 values, and their checksum ``ids_crc32``;
    - ``bucket``, the log2 of the chunk length;
    - a unique ``sequence_id``, and the chunk's ``offset`` in that sequence (always 0).

    Sequence ids order each bucket pseudo-randomly and are independent of the input partitioning. A null or empty text
    yields one chunk containing only ``end_id``. Rows with null or duplicate ids are packed separately, like any other
    row. Other columns are ignored. Texts are never truncated, and empty input returns no rows.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def chunk_batch(batch: pa.RecordBatch) -> pa.Table:
        token_ids, offsets = load_encoder(tokenizer.value).encode(batch[TEXT])
        doc_lengths = np.diff(offsets) + 1
        doc_idx, chunk_lengths = split_into_powers_of_two(doc_lengths, max_length)
        chunk_offsets = counts_to_offsets(chunk_lengths)
        return pa.table(
            {
                DOC_ID: batch[DOC_ID].take(doc_idx),
                "start": chunk_offsets[:-1] - counts_to_offsets(doc_lengths)[doc_idx],
                "length": chunk_lengths,
                "doc_tokens": doc_lengths[doc_idx],
                "ids": binary_array(
                    np.insert(token_ids, offsets[1:], end_id).astype("<u4", copy=False),
                    chunk_offsets,
                ),
            }
        )

    return _assign_sequence_ids(
        map_text_batches(
            docs.select(doc_id(), sanitize_text()),
            chunk_batch,
            _CHUNK_SCHEMA,
            _BATCH_BYTES,
        )
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences to a new directory, partitioned by bucket so a data loader can sample from each."""
    create_parquet_writer(
        sequences.sortWithinPartitions("bucket", "sequence_id")
    ).partitionBy("bucket").save(path)


def split_into_powers_of_two(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decompose each document length into descending powers of two, capped at ``max_length``.

    Returns the document index and the length of each chunk.
    """
    powers = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // powers
    counts[:, 1:] %= 2
    doc_idx, power_idx = np.divmod(
        np.repeat(np.arange(counts.size), counts.ravel()), len(powers)
    )
    return doc_idx, powers[power_idx]


def _assign_sequence_ids(chunks: DataFrame) -> DataFrame:
    # There are only about a dozen buckets, so shard each one to parallelize the row numbering.
    shard = pmod(xxhash64(DOC_ID, "start", "ids_crc32"), lit(1 << _SHARD_BITS))
    chunks = chunks.withColumns(
        {"ids_crc32": crc32("ids"), "bucket": bit_count(col("length") - 1)}
    )
    chunks = chunks.withColumn(
        "shard", shiftleft(col("bucket").cast("long"), _SHARD_BITS) + shard
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard").orderBy("ids_crc32", DOC_ID, "start", "doc_tokens")
    )
    sequence_id = (shiftleft("shard", _NUMBER_BITS) + row_number - 1).alias(
        "sequence_id"
    )
    offset = lit(0).cast("long").alias("offset")
    return chunks.select(
        DOC_ID,
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        sequence_id,
        offset,
        "bucket",
        "ids",
    )
