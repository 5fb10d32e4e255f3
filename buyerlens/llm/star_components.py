"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from buyerlens.llm.storage import materialize
from buyerlens.operators.joins import lookup_join


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the two-column ``edges`` to its ``root``, the smallest node in its connected component.

    Roots get no row of their own. Neither step increases the edge count, and together they reduce each component to a
    star centred on its smallest node in a few iterations (about log n for a chain of n nodes). Minimum neighbours are
    computed by an aggregation and attached by a join that Spark can split, so no task has to hold all neighbours of a
    high-degree node.
    """
    src_col, dst_col = edges.columns
    edges = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = materialize(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(small_star(large_star(edges)))
    return edges


def large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood. Requires ``node > root``."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, min_neighbours, "root", "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them. Requires ``node > root``."""
    relinked_node = when(col("root") == col("lowest"), col("node")).otherwise(
        col("root")
    )
    joined = lookup_join(edges, _min_neighbours(edges), "node")
    return joined.select(
        relinked_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_larger").alias("has_root"), count("*").alias("degree")
    )
    return degrees.filter((col("has_root") == 1) & (col("degree") > 1)).isEmpty()
