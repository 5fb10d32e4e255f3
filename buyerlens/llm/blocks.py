"""Partition a corpus into blocks of whole documents and aggregate values by key across all blocks.

Counting n-grams with one row per occurrence would shuffle many times the size of the corpus. Instead, documents are
partitioned into blocks once and never reshuffled. Each block pre-aggregates its keys and sends them, sorted and
compressed, to range-partitioned shards. The shards return totals in request order, so responses can omit the keys.

With millions of shards, each message would contain a single key, and a hot key would reach its shard from every block.
Each sender is therefore limited to ``fan_out`` receivers. Beyond that, keys are tree-aggregated through relays: each
sums one key range for one group of senders and forwards the result as a block would. Two hops scale past 100 TB.
"""

import itertools
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from buyerlens.llm.arrays import counts_to_offsets, run_start_mask, segment_sums
from buyerlens.llm.documents import DOC_ID, TEXT
from buyerlens.llm.storage import materialize, materialize_bucketed
from buyerlens.shipping import ship_library
from buyerlens.sources.summaries import create_summary_df

BLOCK = "block"
SHARD = "shard"

# A task needs about 60 times this much memory. Larger blocks send fewer, larger messages.
BLOCK_BYTES = 4 << 20
# At this fan-out, a block of the default size still sends about a hundred keys to each receiver.
FAN_OUT = 4096

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 32

_MESSAGE_SCHEMA = f"{BLOCK} long, {SHARD} long, packed binary"
_RESPONSE_SCHEMA = f"{_MESSAGE_SCHEMA}, amount long, credited long"

Block = dict[str, pa.Scalar]


@dataclass(frozen=True)
class BlockTotals:
    """Corpus-wide totals for one block's keys, in key order."""

    # Corpus-wide sums, with one row per metric.
    sums: np.ndarray
    # True in exactly one of the blocks where the key's first metric is positive. Used to count distinct keys.
    credited: np.ndarray


@dataclass(frozen=True)
class BlockTable:
    """A materialized table with one row per block."""

    rows: DataFrame
    count: int
    partitions: int
    fan_out: int

    def apply(
        self,
        func: Callable[[Block, pa.Table], pa.Table],
        side_input: DataFrame,
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block and its cogrouped ``side_input`` rows. Only the side input is shuffled."""

        def apply_to_block(block_row: pa.Table, side_rows: pa.Table) -> pa.Table:
            return func(
                {name: block_row[name][0] for name in block_row.column_names}, side_rows
            )

        return (
            self.rows.groupBy(BLOCK)
            .cogroup(side_input.groupBy(BLOCK))
            .applyInArrow(apply_to_block, schema)
        )

    def tally(
        self,
        count_fn: Callable[[Block, pa.Table], tuple[np.ndarray, ...]],
        side_input: DataFrame | None = None,
    ) -> DataFrame:
        """Sum metrics by key across all blocks and materialize the responses as a side input for ``read_totals``.

        ``count_fn`` returns a block's distinct keys as ascending 64-bit hashes, followed by one or more metric arrays.
        Across all responses, ``amount`` sums to the total of the first metric, and ``credited`` sums to the number of
        keys for which that metric is positive.
        """
        hop = _Hop.first(math.ceil(self.count / 2), self.fan_out)

        def build_messages(block: Block, side_rows: pa.Table) -> pa.Table:
            return hop.messages(block[BLOCK].as_py(), *count_fn(block, side_rows))

        if side_input is None:
            side_input = create_summary_df(self.rows.sparkSession, [], _RESPONSE_SCHEMA)
        return _compute_responses(
            self.apply(build_messages, side_input, _MESSAGE_SCHEMA),
            hop,
            self.partitions,
        )


def partition_into_blocks(
    docs: DataFrame,
    prepare_fn: Callable[[pa.Table], dict[str, pa.Array | bytes]],
    schema: str,
    block_bytes: int,
    fan_out: int = FAN_OUT,
) -> BlockTable:
    """Hash documents into blocks of about ``block_bytes`` of text, apply ``prepare_fn`` to each, and materialize."""
    if block_bytes < 1 or fan_out < 2:
        raise ValueError("block_bytes must be positive, and fan_out at least 2")
    spark = docs.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    total_bytes = (
        docs.agg(F.sum(octet_length(TEXT).cast("long") + _ROW_BYTES)).first()[0] or 0
    )
    num_blocks = max(math.ceil(total_bytes / block_bytes), num_cores)
    num_partitions = min(
        num_blocks, max(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )

    def build_block_row(documents: pa.Table) -> pa.Table:
        fields = {
            name: (
                pa.ListArray.from_arrays([0, len(value)], value)
                if isinstance(value, pa.Array)
                else [value]
            )
            for name, value in prepare_fn(documents).items()
        }
        return pa.table({BLOCK: documents[BLOCK][:1], **fields})

    ship_library(spark)
    partitioned = docs.withColumn(
        BLOCK, pmod(xxhash64(DOC_ID, TEXT), lit(num_blocks))
    ).repartition(num_partitions, BLOCK)
    prepared = partitioned.groupBy(BLOCK).applyInArrow(
        build_block_row, f"{BLOCK} long, {schema}"
    )
    return BlockTable(
        materialize_bucketed(prepared, BLOCK, num_partitions),
        num_blocks,
        num_partitions,
        fan_out,
    )


def read_totals(responses: pa.Table, kinds: int) -> BlockTotals:
    """Decode one block's responses from ``BlockTable.tally``. ``kinds`` is the number of metrics."""
    parts = [
        _unpack(packed) for packed in responses.sort_by(SHARD)["packed"].to_pylist()
    ]
    values = np.hstack([np.empty((kinds + 1, 0), np.int64), *parts])
    return BlockTotals(values[:-1], values[-1].astype(bool))


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each 64-bit hash to one of ``num_shards`` equal-width ranges."""
    return ((keys >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)).astype(
        np.int64
    )


@dataclass(frozen=True)
class _Hop:
    """An aggregation level with one receiver per sender group and key range. Each hop multiplies ranges by ``ways``."""

    ways: int
    groups: int
    ranges: int

    @classmethod
    def first(cls, num_shards: int, fan_out: int) -> "_Hop":
        num_hops = next(
            num_hops
            for num_hops in itertools.count(1)
            if fan_out**num_hops >= num_shards
        )
        ways = next(ways for ways in itertools.count(1) if ways**num_hops >= num_shards)
        return cls(ways, ways ** (num_hops - 1), ways)

    def following(self) -> "_Hop":
        return _Hop(self.ways, self.groups // self.ways, self.ranges * self.ways)

    def messages(self, sender: int, keys: np.ndarray, *metrics: np.ndarray) -> pa.Table:
        # A receiver ID is range * groups + group, so the same modulo gives the next group for both blocks and relays.
        receivers = (
            assign_shards(keys, self.ranges) * self.groups + sender % self.groups
        )
        starts = np.flatnonzero(run_start_mask(receivers))
        deltas = np.diff(keys, prepend=np.uint64(0))
        deltas[starts] = keys[starts]
        packed = _pack(
            np.vstack([deltas.view(np.int64), *metrics]), np.append(starts, len(keys))
        )
        return pa.table(
            {
                BLOCK: np.full(len(starts), sender),
                SHARD: receivers[starts],
                "packed": packed,
            }
        )


class _MessageBatch:
    """Messages received by one shard or relay, with their distinct ``keys`` and per-key metric ``sums``."""

    def __init__(self, messages: pa.Table):
        # Message order determines which sender is credited with a key, so sort to keep task retries deterministic.
        self._messages = messages.sort_by(BLOCK)
        parts = [_unpack(packed) for packed in self._messages["packed"].to_pylist()]
        self._offsets = counts_to_offsets(np.array([part.shape[1] for part in parts]))
        requested_keys = np.concatenate([np.cumsum(part[0]) for part in parts]).view(
            np.uint64
        )
        self.keys, self._slots = np.unique(requested_keys, return_inverse=True)
        self._amounts = np.hstack([part[1:] for part in parts])
        self.sums = np.array(
            [np.bincount(self._slots, metric) for metric in self._amounts], np.int64
        )

    def answers(self, totals: BlockTotals) -> pa.Table:
        """Split the totals for ``keys`` into one response per sender, passing a key's credit to its last contributor."""
        contributors = np.flatnonzero(self._amounts[0])
        last_contributor = np.full(len(self.keys), -1)
        np.maximum.at(last_contributor, self._slots[contributors], contributors)
        credited = np.zeros(len(self._slots), np.int64)
        credited[last_contributor[totals.credited]] = 1
        return pa.table(
            {
                BLOCK: self._messages[BLOCK],
                SHARD: self._messages[SHARD],
                "packed": _pack(
                    np.vstack([totals.sums.take(self._slots, axis=1), credited]),
                    self._offsets,
                ),
                "amount": segment_sums(self._amounts[0], self._offsets),
                "credited": segment_sums(credited, self._offsets),
            }
        )


def _compute_responses(
    messages: DataFrame, hop: _Hop, num_partitions: int
) -> DataFrame:
    """Compute and materialize the responses to one hop's messages, recursing through the remaining hops."""

    def build_responses(received: pa.Table) -> pa.Table:
        batch = _MessageBatch(received)
        return batch.answers(BlockTotals(batch.sums, batch.sums[0] > 0))

    def forward_messages(received: pa.Table) -> pa.Table:
        batch = _MessageBatch(received)
        return hop.following().messages(
            received[SHARD][0].as_py(), batch.keys, *batch.sums
        )

    def relay_responses(received: pa.Table, responses: pa.Table) -> pa.Table:
        batch = _MessageBatch(received)
        return batch.answers(read_totals(responses, kinds=len(batch.sums)))

    if hop.groups == 1:
        return materialize(
            messages.groupBy(SHARD).applyInArrow(build_responses, _RESPONSE_SCHEMA)
        )
    relays = materialize_bucketed(messages, SHARD, num_partitions).groupBy(SHARD)
    responses = _compute_responses(
        relays.applyInArrow(forward_messages, _MESSAGE_SCHEMA),
        hop.following(),
        num_partitions,
    )
    return materialize(
        relays.cogroup(responses.groupBy(BLOCK)).applyInArrow(
            relay_responses, _RESPONSE_SCHEMA
        )
    )


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compress the columns between consecutive offsets, splitting them into byte planes because most bytes are zero."""
    compressor = zstandard.ZstdCompressor(level=1)
    planes = values.view(np.uint8).reshape(*values.shape, 8).transpose(0, 2, 1)
    header = bytes([len(values)])
    spans = zip(offsets, offsets[1:])
    return pa.array(
        [
            header + compressor.compress(planes[..., start:end].copy())
            for start, end in spans
        ],
        pa.binary(),
    )


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], 8, -1
    )
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int64)[..., 0]
