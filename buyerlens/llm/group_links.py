"""Find connected components of similar members within groups of any size, without enumerating pairs.

Each group is hash-partitioned into *tiles* of bounded weight, and its most central member, the *pivot*, is replicated
to all of them. One task finds the components of a tile. Members connected to the pivot are also connected across tiles
and need no pairwise comparison, so a large group of near-duplicates takes linear time. Only the remaining unresolved
members (flagged ``stray``) are then compared against every tile in their group, so no edge is missed.

The second pass costs the number of unresolved members times the group size. If many are unresolved, as with pages
generated from one template, a linear-time prefilter first drops the members that cannot have an edge.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from buyerlens.llm.arrays import run_start_mask
from buyerlens.llm.documents import release_memory
from buyerlens.llm.minhash import Comparison
from buyerlens.llm.storage import materialize
from buyerlens.operators.joins import lookup_join

_TILE_KEYS = ("group", "tile", "stray_tile")
_TILE_ASSIGNMENT_SCHEMA = "group long, tile long, tiles long, node long, weight long, root long, stray boolean"

# Prefiltering a group costs about as much as comparing it against this many tiles of unresolved members.
_PREFILTER_COST = 4

# Returns the input nodes that may have an edge, with a ``leads`` flag set on at least one endpoint of every edge.
Prefilter = Callable[[DataFrame], DataFrame]


def build_similarity_edges(
    members: DataFrame,
    contents: DataFrame,
    compare: Callable[[pa.Array], Comparison],
    prefilter: Prefilter,
    tile_weight: int,
) -> DataFrame:
    """Build edges (``node``, ``root``) that connect every similar pair within a group that ``prefilter`` would allow.

    ``members`` has columns ``group``, ``node``, ``centrality`` and ``weight``. ``contents`` has one row per ``node``,
    with the ``content`` passed to ``compare``.
    """
    num_tiles = ceil(F.sum(least("weight", lit(tile_weight // 2))) / tile_weight)
    pivot = max_by("node", struct("centrality", "node")).alias("pivot")
    groups = members.groupBy("group").agg(num_tiles.alias("tiles"), pivot)
    tiled = lookup_join(members, groups, "group").withColumn(
        "settled", col("node") == col("pivot")
    )
    tiled = tiled.withColumn(
        "tile", _explode_target_tiles("tiles", col("settled"))
    ).withColumn("stray_tile", lit(0))
    first_pass = materialize(_connect_tiles(tiled, contents, compare))

    multi_tile_members = first_pass.filter(col("tiles") > 1)
    edges = first_pass.select("node", "root")
    if not multi_tile_members.filter("stray").isEmpty():
        multi_tile_members = _select_second_pass_members(
            multi_tile_members, prefilter, num_tiles
        )
        unresolved_groups = (
            multi_tile_members.filter("travels")
            .groupBy("group")
            .agg(num_tiles.alias("stray_tiles"))
        )
        second_pass = lookup_join(
            multi_tile_members, unresolved_groups, "group"
        ).withColumn("settled", ~col("stray"))
        # Replicate each member to every ``stray_tile`` of its own tile, and ``travels`` members to every tile as well.
        roles = when(col("travels"), array(lit(False), lit(True))).otherwise(
            array(lit(False))
        )
        second_pass = second_pass.withColumn("visits", explode(roles)).withColumn(
            "tile", _explode_target_tiles("tiles", col("visits"))
        )
        second_pass = second_pass.withColumn(
            "stray_tile", _explode_target_tiles("stray_tiles", ~col("visits"))
        )
        second_pass = second_pass.filter(
            col("visits") | ~col("travels") | (col("stray_tile") != _own("stray_tiles"))
        )
        edges = edges.union(
            _connect_tiles(second_pass, contents, compare).select("node", "root")
        )
    return edges.filter(col("node") != col("root"))


def _select_second_pass_members(
    members: DataFrame, prefilter: Prefilter, num_tiles: Column
) -> DataFrame:
    """Select the members for the second pass, setting ``travels`` on those to replicate to all tiles of their group.

    Every missing edge has a ``stray`` endpoint and a ``leads`` endpoint, so replicating the smaller set is sufficient.
    """
    members = members.withColumn("travels", col("stray"))
    costs = (
        members.filter("stray")
        .groupBy("group")
        .agg((num_tiles > _PREFILTER_COST).alias("costly"))
    )
    if costs.filter("costly").isEmpty():
        return members
    members = materialize(lookup_join(members, costs, "group"))
    costly_members = members.filter("costly")
    candidates = materialize(
        costly_members.join(prefilter(costly_members.select("node").distinct()), "node")
    )
    strategies = candidates.groupBy("group").agg(
        (count_if("leads") < count_if("stray")).alias("few_lead")
    )
    should_replicate = when(col("few_lead"), col("leads")).otherwise(col("stray"))
    prefiltered = lookup_join(candidates, strategies, "group").withColumn(
        "travels", should_replicate
    )
    return materialize(
        members.filter("not costly").unionByName(prefiltered.select(members.columns))
    )


def _own(count: str) -> Column:
    return pmod(xxhash64("node"), col(count))


def _explode_target_tiles(count: str, replicate: Column) -> Column:
    return explode(
        when(replicate, sequence(lit(0), col(count) - 1)).otherwise(array(_own(count)))
    )


def _connect_tiles(
    rows: DataFrame, contents: DataFrame, compare: Callable[[pa.Array], Comparison]
) -> DataFrame:
    """Label each row with the smallest node of its component within the tile. ``settled`` rows start out connected."""

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            nodes = batch["node"].to_numpy()
            is_seed = batch["settled"].to_numpy(zero_copy_only=False)
            roots = np.empty_like(nodes)
            is_unresolved = np.empty_like(is_seed)
            boundaries = [*_tile_starts(batch).tolist(), len(batch)]
            content = batch["content"]
            for start, end in zip(boundaries, boundaries[1:]):
                for component in iter_connected_components(
                    is_seed[start:end], compare(content[start:end])
                ):
                    component += start
                    roots[component], is_unresolved[component] = (
                        nodes[component].min(),
                        not is_seed[component[0]],
                    )
            passthrough = batch.select(["group", "tile", "tiles", "node", "weight"])
            yield passthrough.append_column("root", pa.array(roots)).append_column(
                "stray", pa.array(is_unresolved)
            )
        release_memory()

    rows = rows.select(
        *_TILE_KEYS, "tiles", "node", col("weight").cast("long"), "settled"
    ).join(contents, "node")
    return (
        rows.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
        .mapInArrow(label_components, _TILE_ASSIGNMENT_SCHEMA)
    )


def iter_connected_components(
    is_seed: np.ndarray, is_similar: Comparison
) -> Iterator[np.ndarray]:
    """Yield components by breadth-first search, starting from all seeds at once. Reached members are not retested."""
    component = np.flatnonzero(is_seed).tolist()
    unvisited = np.flatnonzero(~is_seed)
    while component or len(unvisited):
        if not component:
            component = [unvisited[0]]
            unvisited = unvisited[1:]
        cursor = 0
        while cursor < len(component) and len(unvisited):
            is_neighbor = is_similar(component[cursor], unvisited)
            component += unvisited[is_neighbor].tolist()
            unvisited = unvisited[~is_neighbor]
            cursor = cursor + 1
        yield np.array(component)
        component = []


def _tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(
        np.logical_or.reduce(
            [run_start_mask(batch[name].to_numpy()) for name in _TILE_KEYS]
        )
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches to tile boundaries. Most tiles are too small to justify their own grouped UDF call."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*buffered, batch])
        last_tile_start = int(_tile_starts(batch)[-1])
        yield batch[:last_tile_start]
        buffered = [batch[last_tile_start:]]
    yield from buffered
