"""Groups near-duplicate documents using MinHash LSH, to deduplicate training data.

1. Collapse documents with identical shingle sets into a single node.
2. Bucket the nodes by signature band, and verify the candidate pairs in each bucket on their full signatures.
3. Form *candidate clusters* from the connected components of the verified pairs. Fetch only their texts, once each.
4. Confirm edges within each cluster on the full shingle sets. Their connected components are the final groups.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    row_number,
    struct,
    xxhash64,
)

from buyerlens.functions.columns import column, make_unique_name
from buyerlens.llm.documents import (
    DOC_ID,
    ROW_KEY,
    TEXT,
    map_text_batches,
    row_key,
    apply_text_udf,
    sanitize_text,
)
from buyerlens.llm.group_links import Prefilter, build_similarity_edges
from buyerlens.llm.minhash import SKETCH_SCHEMA, MinHash
from buyerlens.llm.star_components import find_connected_components
from buyerlens.llm.storage import materialize
from buyerlens.operators.joins import lookup_join

# Number of signatures, and bytes of text, that a task compares pairwise at a time.
TILE_SIGNATURES = 1024
TILE_BYTES = 1 << 20


def find_near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    tile_signatures: int = TILE_SIGNATURES,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Assign each document to a near-duplicate group: a connected component of the shingle similarity graph.

    Texts are ASCII-lowercased and split on ASCII whitespace. Returns, for each input row: ``doc_id``, its distinct
    shingle count (``n_shingles``), the smallest id in its group (``component_id``), whether the two ids are equal
    (``kept``) and its ``row_key``. The tile sizes bound per-task memory without affecting recall.

    A null or blank text has no shingles and forms a singleton group. Rows are matched on text only, so duplicate rows
    get the same result, while sharing an id does not link rows. ``component_id`` is null only if all ids in the group
    are null. Other columns are ignored. The threshold is inclusive. Texts are never truncated, and empty input returns
    no rows.
    """
    component_id = col("head")[DOC_ID]
    is_kept = component_id.eqNullSafe(col(DOC_ID))
    assignments = _assign_representatives(docs, minhash, tile_signatures, tile_bytes)
    return assignments.select(
        DOC_ID,
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
        ROW_KEY,
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each near-duplicate group, with all its columns.

    Ties between equal or all-null ids are broken by a hash of the text, then by the other columns. Null and blank texts
    are never near-duplicates and are kept once per id.
    """
    key_col, rank_col = (
        make_unique_name(name, docs.columns) for name in (ROW_KEY, "rank")
    )
    assignments = _assign_representatives(docs, minhash, TILE_SIGNATURES, TILE_BYTES)
    representative_keys = assignments.filter(col(ROW_KEY) == col("head")).select(
        col(ROW_KEY).alias(key_col)
    )
    representatives = docs.withColumn(key_col, row_key()).join(
        representative_keys, key_col, "left_semi"
    )
    tiebreakers = [column(name).cast("string") for name in docs.columns]
    ranked = representatives.withColumn(
        rank_col, row_number().over(Window.partitionBy(key_col).orderBy(*tiebreakers))
    )
    return ranked.filter(col(rank_col) == 1).drop(key_col, rank_col)


def _assign_representatives(
    docs: DataFrame, minhash: MinHash, tile_signatures: int, tile_bytes: int
) -> DataFrame:
    """Assign each row its group representative (``head``): the smallest row key, with null ids sorted last."""
    if min(tile_signatures, tile_bytes) < 2:
        raise ValueError("a tile must have room for two members")
    sketch = apply_text_udf(minhash.sketch, SKETCH_SCHEMA).alias("sketch")
    # Node ids are unique within the materialized table, which is all that downstream steps require.
    indexed = docs.select(row_key(), sketch).select(
        ROW_KEY, "sketch.*", monotonically_increasing_id().alias("node")
    )
    sketches = materialize(indexed).withColumn(DOC_ID, col(ROW_KEY)[DOC_ID])
    node_sketch = min_by(
        struct("node", ROW_KEY, "n_shingles", "signature", "low_bytes"), "node"
    ).alias("example")
    min_row_key = F.min(struct(col(DOC_ID).isNull().alias("no_id"), ROW_KEY)).alias(
        "first"
    )
    unique_sketches = (
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(min_row_key, node_sketch)
    )
    unique_sketches = materialize(
        unique_sketches.select("digest", "first", "example.*")
    )

    def fetch_texts(nodes: DataFrame) -> DataFrame:
        node_keys = nodes.join(unique_sketches.select("node", ROW_KEY), "node")
        return (
            node_keys.join(docs.select(row_key(), sanitize_text()), ROW_KEY)
            .dropDuplicates([ROW_KEY])
            .drop(ROW_KEY)
        )

    def prefilter(nodes: DataFrame) -> DataFrame:
        return _prefilter_by_shingle_overlap(
            fetch_texts(nodes),
            nodes.join(unique_sketches.select("node", "n_shingles"), "node"),
            minhash,
        )

    texts = materialize(
        fetch_texts(
            _cluster_candidates(unique_sketches, minhash, prefilter, tile_signatures)
        ).withColumnRenamed(TEXT, "content")
    )
    members = texts.select(
        "group", "node", "centrality", octet_length("content").alias("weight")
    )
    edges = build_similarity_edges(
        members,
        texts.select("node", "content"),
        minhash.compare_texts,
        prefilter,
        tile_bytes,
    )
    roots = find_connected_components(edges)

    components = unique_sketches.join(roots, "node", "left").select(
        "digest", "first", coalesce("root", "node").alias("root")
    )
    representatives = components.groupBy("root").agg(
        F.min("first")[ROW_KEY].alias("head")
    )
    joined = sketches.join(
        lookup_join(components, representatives, "root").select("digest", "head"),
        "digest",
        "left",
    )
    return joined.select(
        DOC_ID, "n_shingles", ROW_KEY, coalesce("head", ROW_KEY).alias("head")
    )


def _cluster_candidates(
    sketches: DataFrame, minhash: MinHash, prefilter: Prefilter, tile_signatures: int
) -> DataFrame:
    """Return the nodes with at least one verified signature match, with their candidate cluster id as ``group``."""
    band_hashes = [
        xxhash64(
            lit(band),
            F.slice("signature", band * minhash.band_size + 1, minhash.band_size),
        )
        for band in range(minhash.bands)
    ]
    node_buckets = sketches.select("node", explode(array(*band_hashes)).alias("group"))
    bucket_sizes = (
        node_buckets.groupBy("group")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
    # The most central text among its near-duplicates falls into the largest buckets. Each node has one row per band.
    centrality = F.sum("size").over(Window.partitionBy("node"))
    members = materialize(
        lookup_join(node_buckets, bucket_sizes, "group").withColumn(
            "centrality", centrality
        )
    )

    oversized = members.filter(col("size") > tile_signatures)
    candidates = members
    if not oversized.isEmpty():
        eligible_nodes = _prefilter_by_signature(
            sketches.join(oversized, "node", "left_semi"), minhash
        )
        candidates = members.filter(col("size") <= tile_signatures).unionByName(
            oversized.join(eligible_nodes, "node")
        )
    signatures = sketches.select("node", col("low_bytes").alias("content"))
    weighted = candidates.withColumn("weight", lit(1))
    edges = build_similarity_edges(
        weighted, signatures, minhash.compare_signatures, prefilter, tile_signatures
    )

    components = find_connected_components(edges)
    clusters = components.select(
        explode(array("node", "root")).alias("node"), col("root").alias("group")
    )
    node_attributes = clusters.unionByName(
        members.select("node", "centrality"), allowMissingColumns=True
    )
    nodes = node_attributes.groupBy("node").agg(
        F.max("group").alias("group"), F.max("centrality").alias("centrality")
    )
    return nodes.filter(col("group").isNotNull())


def _prefilter_by_signature(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the nodes from oversized buckets whose signature could pass verification against another such node.

    A passage quoted by many unrelated documents skews the buckets with nodes that would all need pairwise comparison.
    The number of positions where a node matches any other node is an upper bound on its matches with a single node, and
    computing that bound only takes a count.
    """
    hashes = sketches.select("node", posexplode("signature").alias("place", "minimum"))
    frequencies = hashes.groupBy("place", "minimum").agg(
        F.min("node").alias("node"), count("*").alias("holders")
    )
    unshared = frequencies.filter(col("holders") == 1).select("node", "holders")
    counts = (
        unshared.union(sketches.select("node", lit(0)))
        .groupBy("node")
        .agg(F.sum("holders").alias("unshared"))
    )
    return counts.filter(
        minhash.size - col("unshared") >= minhash.least_agreement
    ).select("node")


def _prefilter_by_shingle_overlap(
    texts: DataFrame, sizes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the nodes that share enough shingles with all other nodes combined to possibly match one of them.

    At Jaccard similarity t, the intersection covers at least t of either set and 2t / (1 + t) of the smaller one.
    ``leads`` flags nodes that could be the smaller set of a pair. Both bounds are exact, so no edges are lost.
    """
    counts = map_text_batches(
        texts,
        lambda batch: minhash.count_holders(batch[TEXT], batch["node"]),
        "shingle long, holders long, node long",
    )
    doc_freqs = counts.groupBy("shingle").agg(
        F.min("node").alias("node"), F.sum("holders").alias("holders")
    )
    unshared_counts = (
        doc_freqs.filter(col("holders") == 1)
        .groupBy("node")
        .agg(count("*").alias("unshared"))
    )
    n_shingles = col("n_shingles")
    percent = minhash.percent
    n_shared = n_shingles - coalesce("unshared", lit(0))
    candidates = sizes.join(unshared_counts, "node", "left").filter(
        100 * n_shared >= percent * n_shingles
    )
    return candidates.select(
        "node", ((100 + percent) * n_shared >= 2 * percent * n_shingles).alias("leads")
    )
