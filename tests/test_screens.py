"""Test that key prefilters reduce shuffle input and preserve join results, even when the bitmap is saturated."""

import pytest

from buyerlens.operators import screens
from tests.support import assert_same_rows, table


@pytest.mark.parametrize("words", [1, screens.SCREEN_WORDS])
def test_prefiltered_joins_match_plain_joins(spark, monkeypatch, words):
    monkeypatch.setattr(screens, "SCREEN_WORDS", words)
    records = [(n, n % 150) for n in range(200)] + [(200, None)]
    key_values = set(range(0, 150, 4))
    facts = table(spark, "_word int, k int", records)
    keys = table(spark, "k bigint", [(k,) for k in (*key_values, 0, None)])
    assert_same_rows(
        screens.semi_join_keys(facts, keys),
        [row for row in records if row[1] in key_values],
    )
    for anti_join in (screens.without_keys, screens.without_many_keys):
        assert_same_rows(
            anti_join(facts, keys), [row for row in records if row[1] not in key_values]
        )


def test_prefilter_drops_nearly_all_unmatched_rows(spark):
    assert (
        1000
        <= screens.prefilter_by_keys(spark.range(100_000), spark.range(1000)).count()
        < 1100
    )
