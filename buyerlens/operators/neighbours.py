"""Exact k-nearest-neighbour search in low dimensions, without a cross join of queries and candidates.

The space is recursively split at quantiles into cells with a bounded number of candidates, and Spark
shuffles both sides by cell. Each query first searches its own cell. That gives a search radius, and
only the other cells within that radius are searched as well. The split points are stored in one table
per tree level, and rows traverse the tree through joins.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_remove,
    array_size,
    asc,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    nullif,
    percentile_approx,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    var_pop,
    when,
    xxhash64,
)

from buyerlens.operators.joins import lookup_join
from buyerlens.operators.ranking import top_per_group
from buyerlens.sources.scratch import checkpoint, scratch_table

# An oversized cell is split into at most this many children. A child's ID is its parent's ID plus one digit.
PARTS = 4

# Approximate limits per task: the queries it receives from one cell, and the distances it holds in memory at once.
QUERIES_PER_TASK = 50_000
DISTANCES_PER_BLOCK = 1 << 20


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    axes: Sequence[str],
    count: int,
    cell_size: int = 2048,
) -> DataFrame:
    """Return each query's ``count`` nearest candidates as ``id``, ``neighbour``, Euclidean ``distance`` and ``rank``.

    Both inputs must have a unique string ``id`` and non-null ``axes`` columns.
    """
    axes = list(axes)
    partitioned, levels = partition_into_cells(candidates, axes, count, cell_size)
    initial_queries = queries.select(
        "id", *axes, lit(0.0).alias("radius"), lit(float("inf")).alias("bound")
    )
    home_cells = checkpoint(_find_search_cells(initial_queries, levels, axes))
    local_matches = checkpoint(_search(home_cells, partitioned, axes, count))

    radii = local_matches.groupBy("id").agg(
        when(F.count("*") == count, F.max("distance")).alias("farthest")
    )
    with_radius = home_cells.join(radii, "id", "left").withColumn(
        "radius", coalesce("farthest", "bound")
    )
    other_cells = _find_search_cells(
        with_radius.withColumnRenamed("cell", "home"), levels, axes
    ).where("cell <> home")
    matches = local_matches.unionByName(
        _search(checkpoint(other_cells), partitioned, axes, count)
    )
    return top_per_group(
        matches, ["id"], [asc("distance"), asc("neighbour")], count, "rank"
    )


def partition_into_cells(
    candidates: DataFrame, axes: list[str], count: int, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the candidates assigned to a ``cell`` of at most ``cell_size`` rows, and each level's split points."""
    # A query can use at most `count` candidates with identical coordinates, so drop the rest.
    pruned = top_per_group(candidates, axes, [asc("id")], count, "rank")
    partitioned = checkpoint(pruned.select("id", *axes, lit("").alias("cell")))
    levels = []
    while not (
        splits := scratch_table(_cuts(partitioned, axes, max(cell_size, count)))
    ).isEmpty():
        levels.append(splits)
        child_index = array_size(
            F.filter("cuts", lambda split: split < get(array(*axes), col("axis")))
        )
        cell = concat_ws("", "cell", child_index).alias("cell")
        partitioned = checkpoint(
            partitioned.join(splits, "cell", "left").select("id", *axes, cell)
        )
    return partitioned, levels


def _cuts(partitioned: DataFrame, axes: list[str], cell_size: int) -> DataFrame:
    """Return each oversized cell's highest-variance ``axis``, its split points (``cuts``) and its bounding box."""
    probabilities = [i / PARTS for i in range(1, PARTS)]
    stats = [
        struct(
            (F.min(axis) < F.max(axis)).alias("varies"),
            var_pop(axis).alias("variance"),
            lit(i).alias("axis"),
            percentile_approx(axis, probabilities, 100).alias("quantiles"),
        )
        for i, axis in enumerate(axes)
    ]
    bounds = [
        array(*map(agg_func, axes)).alias(name)
        for name, agg_func in (("low", F.min), ("high", F.max))
    ]
    cells = partitioned.groupBy("cell").agg(
        F.count("*").alias("size"), array_max(array(*stats)).alias("by"), *bounds
    )
    low, high = (col(name)[col("by.axis")] for name in ("low", "high"))
    # A value equal to a split point goes to the lower child. If every quantile equals the maximum, use the midpoint.
    quantiles = array_remove(array_distinct("by.quantiles"), high)
    midpoint = coalesce(nullif((low + high) / 2, high), low)
    splits = when(size(quantiles) > 0, quantiles).otherwise(array(midpoint))
    return cells.where(col("size") > cell_size).select(
        "cell", "by.axis", splits.alias("cuts"), "low", "high"
    )


def _find_search_cells(
    rows: DataFrame, levels: list[DataFrame], axes: list[str]
) -> DataFrame:
    """Replicate each row for its own ``cell`` and for every cell closer than its ``radius``.

    A split cell has enough candidates for any query, so the distance to its farthest corner tightens ``bound``.
    """

    def norm(offsets: list[Column]) -> Column:
        return sqrt(sum(offset * offset for offset in offsets))

    indexed_axes = list(enumerate(map(col, axes)))
    max_distance = norm(
        [greatest(x - col("low")[i], col("high")[i] - x) for i, x in indexed_axes]
    )
    value = get(array(*axes), col("axis"))
    child_index = col("part")
    lower = get("cuts", child_index - 1)
    upper = get("cuts", child_index)
    gaps = {f"gap_{i}": col("axis") == i for i, _ in indexed_axes}
    updates = {
        **{
            gap: greatest(gap, when(is_split, greatest(lower - value, value - upper)))
            for gap, is_split in gaps.items()
        },
        "inside": col("inside")
        & ~((value <= lower) | (value > upper)).eqNullSafe(True),
        "cell": concat_ws("", "cell", child_index),
        "bound": least("bound", max_distance * 1.001),
    }
    within_radius = col("inside") | (norm(list(map(col, gaps))) < col("radius"))

    rows = rows.withColumns(
        {"cell": lit(""), "inside": lit(True)} | dict.fromkeys(gaps, lit(0.0))
    )
    for splits in levels:
        child_indices = explode_outer(sequence(lit(0), array_size("cuts")))
        exploded = rows.join(splits, "cell", "left").withColumn("part", child_indices)
        rows = exploded.withColumns(updates).where(within_radius).select(rows.columns)
    return rows.drop("inside", *gaps)


def _search(
    queries: DataFrame, candidates: DataFrame, axes: list[str], count: int
) -> DataFrame:
    """Find each query's nearest candidates within its ``cell``. Cells with many queries are sharded across tasks."""

    def find_nearest(
        query_pdf: pd.DataFrame, candidate_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        points = query_pdf[axes].to_numpy()
        targets = candidate_pdf[axes].to_numpy()
        k = min(count, len(targets))
        squared_norms = (targets**2).sum(axis=1)
        blocks = np.array_split(
            points, len(points) * len(targets) // DISTANCES_PER_BLOCK + 1
        )
        # Rank by squared distance, omitting the query's squared norm because it is the same for all candidates.
        nearest_indices = np.concatenate(
            [
                (squared_norms - 2 * block @ targets.T)
                .argpartition(k - 1)[:, :k]
                .copy()
                for block in blocks
            ]
        )
        return pd.DataFrame(
            {
                "id": query_pdf["id"].to_numpy().repeat(k),
                "neighbour": candidate_pdf["id"].to_numpy()[nearest_indices].ravel(),
                "distance": np.linalg.norm(
                    points[:, None, :] - targets[nearest_indices], axis=2
                ).ravel(),
            }
        )

    shard_counts = queries.groupBy("cell").agg(
        ceil(F.count("*") / QUERIES_PER_TASK).alias("shards")
    )
    hashed_shard = pmod(xxhash64("id"), "shards")
    all_shards = explode(sequence(lit(0), col("shards") - 1))
    grouped_queries, grouped_candidates = (
        lookup_join(df, shard_counts, "cell")
        .select("cell", shard.alias("shard"), "id", *axes)
        .groupBy("cell", "shard")
        for df, shard in ((queries, hashed_shard), (candidates, all_shards))
    )
    return grouped_queries.cogroup(grouped_candidates).applyInPandas(
        find_nearest, "id string, neighbour string, distance double"
    )
