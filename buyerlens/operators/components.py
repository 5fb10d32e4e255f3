"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from buyerlens.operators.joins import lookup_join
from buyerlens.sources.scratch import scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its component's ``smallest`` node and ``size``.

    Each iteration maps every node to a representative: the node with the smallest hash among itself
    and its neighbours. Only edges between different representatives are kept. The graph shrinks by a
    constant factor each time, so a chain of n nodes takes about log n iterations. Adjacency lists are
    never materialised. Nodes with only self-loops are excluded.
    """
    edges = scratch_table(_undirected(edges.toDF("a", "b")))
    contractions = []
    while not edges.isEmpty():
        contractions.append(
            scratch_table(_choose_representatives(edges, seed=len(contractions)))
        )
        edges = scratch_table(_undirected(_contract(edges, contractions[-1])))

    labels = edges.toDF("node", "leader")
    for contraction in reversed(contractions):
        final_labels = labels.toDF("leader", "final")
        labels = contraction.join(final_labels, "leader", "left").select(
            "node", coalesce("final", "leader").alias("leader")
        )
    labels = scratch_table(labels)
    components = labels.groupBy("leader").agg(
        F.min("node").alias("smallest"), count("*").alias("size")
    )
    return lookup_join(labels, components, "leader").drop("leader")


def _undirected(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), name).alias("draw"), col(name).alias("id"))
        for name in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("leader"))


def _contract(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = (
            edges.join(representatives.toDF(endpoint, "leader"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    return edges
