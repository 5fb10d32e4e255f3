"""Use a Bloom filter to avoid shuffling rows whose join key cannot match.

The filter has a bounded size and is broadcast as a table. It has no false negatives, and the rows that pass it are
still compared exactly. A very large key set only makes it less selective.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from buyerlens.functions.columns import column, make_unique_name
from buyerlens.operators.joins import null_safe_join
from buyerlens.sources.scratch import scratch_table

# Maximum Bloom filter size in 64-bit words, stored one per row.
SCREEN_WORDS = 1 << 19


def split_by_hash(
    rows: DataFrame, row_hash: Column, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose 64-bit hash may be in the first column of ``hashes`` and definite non-matches."""
    word_col, bits_col = (
        make_unique_name(name, rows.columns) for name in ("_word", "_bits")
    )
    key_hash = column(hashes.columns[0])
    bloom_filter = hashes.groupBy(_word(key_hash).alias(word_col)).agg(
        bit_or(_bloom_mask(key_hash)).alias(bits_col)
    )
    joined = rows.join(
        broadcast(bloom_filter), _word(row_hash) == col(word_col), "left"
    )
    might_match = coalesce(bits_col, lit(0)).bitwiseAND(
        _bloom_mask(row_hash)
    ) == _bloom_mask(row_hash)
    return joined.filter(might_match).drop(word_col, bits_col), joined.filter(
        ~might_match
    ).drop(word_col, bits_col)


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches on all columns of ``keys`` and definite non-matches. Matching is null-safe."""
    hashes = keys.select(xxhash64(*map(column, keys.columns)).alias("hash"))
    key_cols = [column(field.name).try_cast(field.dataType) for field in keys.schema]
    return split_by_hash(rows, xxhash64(*key_cols), hashes)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows that match a row of ``keys``, plus possible false positives."""
    return split_by_keys(rows, keys)[0]


def semi_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join on the columns of ``keys``, shuffling only the rows that pass the Bloom filter."""
    return (
        prefilter_by_keys(rows, keys)
        .join(keys, keys.columns, "left_semi")
        .select(*map(column, rows.columns))
    )


def without_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join on the columns of ``keys``, shuffling only the rows that pass the Bloom filter."""
    candidates, unmatched = split_by_keys(rows, keys)
    return unmatched.unionByName(candidates.join(keys, keys.columns, "left_anti"))


def without_many_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Like ``without_keys``, for dropping many rows. Shuffles only their keys, at the cost of an extra pass."""
    candidates, unmatched = split_by_keys(rows, keys)
    retained_keys = scratch_table(
        candidates.select(keys.columns).join(keys, keys.columns, "left_anti").distinct()
    )
    return unmatched.unionByName(
        null_safe_join(
            prefilter_by_keys(candidates, retained_keys),
            retained_keys,
            keys.columns,
            "left_semi",
        )
    )


def _word(key_hash: Column) -> Column:
    return key_hash.bitwiseAND(SCREEN_WORDS - 1)


def _bloom_mask(key_hash: Column) -> Column:
    """Build a 64-bit mask from three bit positions taken from the high bits of the hash."""
    positions = [
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
