"""Test that skew-resistant operators match their single-task equivalents."""

import random
from datetime import date, timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ntile, percentile

from buyerlens.operators import neighbours, ranking
from buyerlens.operators.components import connected_components
from buyerlens.operators.levels import count_active_intervals_by_day
from buyerlens.operators.periods import merge_consecutive_versions
from buyerlens.operators.quantiles import exact_quantiles
from buyerlens.operators.ranking import with_ntiles
from buyerlens.operators.running import (
    SLICE,
    max_before,
    min_after,
    slice_rows,
    sum_after,
    sum_before,
    with_running_aggregates,
)
from tests.support import assert_same_rows, rows, table

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with many ties, about half its rows under one hot key and a quarter under the null key."""
    rng = random.Random(1)
    records = [
        (
            rng.choice(["hot", "hot", None, f"{rng.choice('az')}{rng.randrange(40)}"]),
            row_id,
            rng.choice([None, 0.0, 0.0, 1.5, -2.0, rng.random()]),
        )
        for row_id in rng.sample(range(900), 900)
    ]
    return table(spark, "g string, id int, v double", records)


@pytest.mark.parametrize("buckets", [1, 4, 7])
def test_ntiles_match_builtin_for_every_group_size(spark, buckets):
    df = table(
        spark,
        "g int, id int, v int",
        [(size, row or None, row % 3) for size in range(1, 30) for row in range(size)],
    )
    expected = df.withColumn(
        "score", ntile(buckets).over(Window.partitionBy("g").orderBy("v", "id"))
    )
    assert_same_rows(
        with_ntiles(df, {"score": col("v")}, "id", buckets, ["g"]), expected
    )


@pytest.mark.parametrize("size", [0, 1, 2, 6, 899])
def test_global_ntiles_break_ties_and_sort_nulls_first(skewed, size):
    df = skewed.filter(col("id") < size)
    sort_keys = {"up": col("v"), "down": -col("v")}
    expected = df.withColumns(
        {
            name: ntile(4).over(Window.orderBy(value, "id"))
            for name, value in sort_keys.items()
        }
    )
    assert_same_rows(with_ntiles(df, sort_keys, "id", 4), expected)


@pytest.mark.parametrize("group", [["g"], []])
def test_ntiles_split_ties_exceeding_task_row_limit(skewed, monkeypatch, group):
    monkeypatch.setattr(ranking, "ROWS_PER_TASK", 10)
    expected = skewed.withColumn(
        "score", ntile(7).over(Window.partitionBy(*group).orderBy("v", "id"))
    )
    assert_same_rows(with_ntiles(skewed, {"score": col("v")}, "id", 7, group), expected)


def test_ntiles_order_extreme_and_nearly_equal_values(spark):
    literals = [
        "-inf",
        "-1e308",
        "-1",
        "-1e-300",
        "-0.0",
        "0.0",
        "1e-300",
        "1",
        "1.0000001",
        "1e308",
        "inf",
        "nan",
        None,
    ]
    df = table(spark, "id int, v string", enumerate(literals[::-1] * 3))
    value = col("v").cast("double")
    expected = df.withColumn("score", ntile(19).over(Window.orderBy(value, "id")))
    assert_same_rows(with_ntiles(df, {"score": value}, "id", 19), expected)


@pytest.mark.parametrize("group", [["g"], []])
def test_running_aggregates_match_window_functions(skewed, group):
    window = Window.partitionBy(*group).orderBy("v", "id")
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    after = window.rowsBetween(1, Window.unboundedFollowing)
    expected = skewed.withColumns(
        {
            "a": F.sum("id").over(before),
            "b": F.sum("id").over(after),
            "c": F.max("id").over(before),
            "d": F.min("v").over(after),
        }
    )
    actual = with_running_aggregates(
        skewed,
        group,
        ["v", "id"],
        a=sum_before("id"),
        b=sum_after("id"),
        c=max_before("id"),
        d=min_after("v"),
    )
    assert_same_rows(actual, expected.fillna(0, ["a", "b"]))


def test_hot_key_is_distributed_evenly_across_slices(skewed):
    sliced = slice_rows(skewed, ["g"], ["id"])
    assert (
        max(size for _, size in rows(sliced.groupBy(SLICE).count()))
        < 0.3 * skewed.count()
    )


def test_quantiles_match_builtin_percentile(skewed):
    quantiles = {"low": 0.0, "median": 0.5, "high": 0.9, "top": 1.0}
    expected = (
        skewed.dropna(subset="v")
        .groupBy("g")
        .agg(*[percentile("v", q) for q in quantiles.values()])
    )
    assert_same_rows(exact_quantiles(skewed, ["g"], "v", quantiles), expected)


def test_consecutive_versions_merge_across_slices(spark):
    values = ["a"] * 300 + [None] * 2 + ["b", "a", None] + ["a"] * 200
    versions = table(
        spark,
        "k string, at int, held string",
        [("k", index or None, value) for index, value in enumerate(values)],
    )
    expected, start = [], 0
    for period_number, (value, run) in enumerate(groupby(values), start=1):
        end = start + len(list(run))
        expected.append(
            (
                "k",
                period_number,
                value,
                start or None,
                end if end < len(values) else None,
                end - start,
            )
        )
        start = end
    assert_same_rows(
        merge_consecutive_versions(versions, "k", ["at"], ["held"]), expected
    )


def test_daily_active_counts_handle_open_empty_and_reversed_intervals(spark):
    def offset_to_date(offset):
        return None if offset is None else date(2024, 2, 27) + timedelta(offset)

    intervals = [
        (0, 0, 2),
        (0, 1, None),
        (1, 1, 1),
        (2, 3, 1),
        (2, None, 4),
        (5, 5, 90),
        (5, 60, None),
    ]
    df = table(
        spark,
        "day date, start date, end date",
        [tuple(map(offset_to_date, offsets)) for offsets in intervals],
    )
    active_counts = count_active_intervals_by_day(
        df, "day", {"level": (col("start"), col("end"))}
    )
    assert_same_rows(
        active_counts,
        [
            (offset_to_date(offset), count)
            for offset, count in enumerate([1, 2, 1, 1, 1, 2])
        ],
    )


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain = random.Random(2).sample(range(1000, 1400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(7, 307)),
        (1, 2),
        (2, 1),
        (1, 2),
        (3, 3),
        (None, 4),
    ]
    expected = [
        *((node, 1000, 400) for node in chain),
        *((node, 7, 300) for node in range(7, 307)),
        (1, 1, 2),
        (2, 1, 2),
    ]
    assert_same_rows(
        connected_components(table(spark, "a int, b int", edges)), expected
    )


@pytest.mark.parametrize("candidate_count", [0, 3, 1500])
def test_nearest_neighbours_match_brute_force(spark, monkeypatch, candidate_count):
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 40)
    rng = np.random.default_rng(3)

    def generate_points(count: int) -> np.ndarray:
        """Generate points with heavy-tailed, normal, three-valued and constant axes; about a third are identical."""
        samples = np.c_[
            rng.standard_cauchy(count),
            rng.normal(size=count),
            rng.integers(0, 3, count),
            np.zeros(count),
        ]
        return np.where(rng.random((count, 1)) < 1 / 3, 0.5, samples)

    query_points = generate_points(300)
    candidate_points = generate_points(candidate_count)
    queries, candidates = (
        table(
            spark,
            "id string, w double, x double, y double, z double",
            [(str(n), *point) for n, point in enumerate(points.tolist())],
        )
        for points in (query_points, candidate_points)
    )
    actual = rows(
        neighbours.nearest_neighbours(
            queries, candidates, "wxyz", count=5, cell_size=40
        )
    )

    distances = np.linalg.norm(query_points[:, None] - candidate_points[None], axis=2)
    expected = [
        (str(n), rank, float(d))
        for n, row in enumerate(np.sort(distances)[:, :5])
        for rank, d in enumerate(row, start=1)
    ]
    assert_same_rows(
        [(query, rank, distance) for query, _, distance, rank in actual], expected
    )
    assert all(
        distance == pytest.approx(distances[int(query), int(neighbour)])
        for query, neighbour, distance, _ in actual
    )
    assert len({(query, neighbour) for query, neighbour, *_ in actual}) == len(actual)
    partitioned, _ = neighbours.partition_into_cells(
        candidates, list("wxyz"), count=5, cell_size=40
    )
    assert partitioned.groupBy("cell").count().filter("count > 40").isEmpty()
