"""Key validation compares hashes first and falls back to the full keys on a collision."""

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from buyerlens.quality import keys
from tests.support import rows, table


def test_full_keys_are_compared_only_on_hash_collision(spark, monkeypatch):
    audited_dtypes = []
    original_audit = keys.key_audit
    monkeypatch.setattr(
        keys,
        "key_audit",
        lambda tables, table_keys: audited_dtypes.extend(tables["t"].dtypes)
        or original_audit(tables, table_keys),
    )
    tables = {"t": table(spark, "id string", [("a",), ("b",)])}
    assert rows(keys.validate_keys(tables, {"t": ["id"]})) == [("t", 2, 2, 0, True)]
    assert audited_dtypes == [("hash", "bigint")]

    monkeypatch.setattr(F, "xxhash64", lambda *_: lit(0))
    assert rows(keys.validate_keys(tables, {"t": ["id"]})) == [("t", 2, 2, 0, True)]
    assert audited_dtypes[-1] == ("id", "string")
