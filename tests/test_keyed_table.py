from pathlib import Path

import pytest
from pyspark.sql.functions import col

from buyerlens.sources.keyed_table import KeyedTable
from tests.support import rows, table

SCHEMA = "k string, v int"


@pytest.fixture
def stored(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path / "table"), ["k"], SCHEMA, compact_after=3, buckets=1
    )
    assert not keyed_table.exists() and rows(keyed_table.read()) == []
    keyed_table.replace(table(spark, SCHEMA, [("a", 1), ("b", 1), (None, 1)]))
    return keyed_table


def upsert_values(
    keyed_table: KeyedTable, values: dict, batch: int | None = None
) -> None:
    keyed_table.upsert(
        table(keyed_table.spark, SCHEMA, values.items()),
        delete_where=col("v") < 0,
        batch=batch,
    )


def test_upsert_inserts_updates_and_deletes_including_null_key(stored):
    upsert_values(stored, {"a": -1, None: 2, "c": None})
    assert dict(rows(stored.read())) == {"b": 1, None: 2, "c": None}
    upsert_values(stored, {"a": 3, None: -1})
    assert dict(rows(stored.read())) == {"a": 3, "b": 1, "c": None}
    assert rows(stored.lookup(table(stored.spark, "v int", [(None,), (None,)]))) == [
        ("c", None)
    ]


def test_lookup_excludes_superseded_and_deleted_rows(stored):
    upsert_values(stored, {"a": 2, "c": 1})
    upsert_values(stored, {"b": -1, "c": 2})
    keys = table(
        stored.spark, "k string", [("a",), ("b",), ("c",), (None,), ("unknown",)]
    )
    assert dict(rows(stored.lookup(keys))) == {"a": 2, "c": 2, None: 1}
    assert rows(stored.lookup(table(stored.spark, "v int", [(1,), (-1,)]))) == [
        (None, 1)
    ]


def test_batch_replay_reads_prior_state_and_is_idempotent_after_compaction(stored):
    for batch in range(6):
        upsert_values(
            KeyedTable(stored.spark, stored.path, ["k"], SCHEMA, compact_after=3),
            {"a": batch + 10},
            batch,
        )
    assert len(stored.read().inputFiles()) <= len(
        list(max(Path(stored.path).iterdir()).rglob("*.parquet"))
    )
    upsert_values(stored, {"a": 99}, batch=5)
    assert dict(rows(stored.read(before_batch=5)))["a"] == 14
    assert dict(rows(stored.read()))["a"] == 15

    referenced_files = (
        stored.read().inputFiles() + stored.read(before_batch=5).inputFiles()
    )
    assert len(stored.superseded()) == 4
    assert not any(
        version_dir in file
        for version_dir in stored.superseded()
        for file in referenced_files
    )


def test_uncommitted_version_is_ignored_and_can_be_retried(stored):
    upsert_values(stored, {"a": 2}, batch=0)
    (max(Path(stored.path).iterdir()) / "_SUCCESS").unlink()
    assert dict(rows(stored.read()))["a"] == 1
    upsert_values(stored, {"a": 3}, batch=0)
    assert dict(rows(stored.read()))["a"] == 3


def test_lookup_and_compaction_touch_only_the_matching_bucket(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), ["k"], SCHEMA, compact_after=3, buckets=4
    )
    keyed_table.replace(
        spark.range(20_000).selectExpr("md5(string(id)) AS k", "1 AS v")
    )
    base_files = set(keyed_table.read().inputFiles())
    target_key = keyed_table.read().first().k
    for value in (2, 3, -1):
        upsert_values(keyed_table, {target_key: value})

    reopened_table = KeyedTable(spark, str(tmp_path), ["k"], SCHEMA)
    lookup_df = reopened_table.lookup(table(spark, "k string", [(target_key,)]))
    assert rows(lookup_df) == [] and reopened_table.read().count() == 19_999
    # Compaction merges the small deltas without rewriting the large base files.
    assert (
        base_files < set(reopened_table.read().inputFiles())
        and len(reopened_table.read().inputFiles()) == len(base_files) + 1
    )
    assert len({Path(file).parent.name for file in lookup_df.inputFiles()}) == 1


def test_writer_deletes_only_its_own_superseded_versions(stored):
    preexisting_paths = set(Path(stored.path).rglob("*"))
    new_writer = KeyedTable(stored.spark, stored.path, ["k"], SCHEMA, compact_after=2)
    for batch in range(8):
        upsert_values(
            new_writer,
            {"a": batch, "b": -1, None: -1} if batch != 3 else {"a": -1},
            batch,
        )
        assert rows(new_writer.read()) == ([("a", batch)] if batch != 3 else [])
    assert len(list(Path(stored.path).iterdir())) <= 6 and all(
        map(Path.exists, preexisting_paths)
    )
