"""Similarity self-join of documents on the Jaccard similarity of their word n-grams, using MinHash LSH banding.

1. Documents with identical n-gram sets are deduplicated into one *node*, so duplicates add no further cost.
2. Nodes are shuffled by band hash. Nodes that share a band hash (a *bucket*) are candidates.
3. Candidates are partitioned into bounded-size *tiles* that co-locate nodes from the same bucket. A node's full
   n-gram set is replicated only to tiles it shares a bucket with, so each candidate pair is verified in exactly
   one task.
4. Tasks return link counts and spanning trees instead of pairs, and the trees are merged into clusters.

Buckets are never capped, and no join materializes the pairs in a bucket. A very large group of near-duplicates is
split across many tiles, and counting its links requires an all-pairs comparison. When only cluster assignments are
needed, a linear pass first verifies that the group is connected. Members of such a *large cluster* (the ``crowd``
column) are then compared only with nodes outside it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    xxhash64,
)

from wattmill.llm.batches import chunks, list_values, to_binary_array, to_list_array
from wattmill.llm.components import connected_components
from wattmill.llm.corpus import ROW_KEY_TYPE, filter_documents, row_key, sanitized_text
from wattmill.llm.minhash import (
    Banding,
    compute_band_hashes,
    choose_banding,
    hash_ngram_sets,
    compute_jaccard_similarities,
)
from wattmill.llm.staging import stage
from wattmill.operators.frames import (
    broadcast_if_small,
    create_literal_frame,
    struct_of,
)
from wattmill.operators.skew import salted_join

_NO_CLUSTER = -1


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and tuning options for the LSH search.

    Attributes:
        n: Words per n-gram. Words are split on ASCII whitespace and lowercased.
        threshold: Minimum Jaccard similarity for two documents to be linked.
        recall: Probability of finding a pair exactly at the threshold. More similar pairs have higher recall.
        max_hashes: Maximum number of MinHash values per document.
        tile_grams: Approximate maximum number of n-grams per tile, which bounds task memory.
        tile_nodes: Approximate maximum number of nodes per tile, which bounds task runtime.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    max_hashes: int = 160
    tile_grams: int = 1_000_000
    tile_nodes: int = 2_000

    @property
    def banding(self) -> Banding:
        """The band and row counts that achieve the target recall."""
        return choose_banding(self.threshold, self.recall, self.max_hashes)


def cluster_similar_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents into the connected components of their similarity graph.

    A text with fewer than ``n`` words is linked only to texts with the same words. Null, empty and blank texts are
    all linked to each other, as are duplicate rows.

    Args:
        count_links: If false, omit ``n_links``. The clusters are the same, but much cheaper to compute for large
            groups of near-duplicates.

    Returns:
        One row per input row: ``doc_id``; ``class_id``, the smallest id in its cluster; ``n_links``, the number of
        other rows that meet the threshold, including duplicates; ``class_size``; ``kept``, true for exactly one row
        per cluster, the one with the smallest id; and ``row_key``.
    """
    sketches, nodes = _sketch_documents(docs, similarity)
    buckets = _find_shared_buckets(nodes)
    large_clusters = (
        _create_empty_clusters(nodes)
        if count_links
        else _find_large_clusters(docs, nodes, buckets, similarity)
    )
    tile_links = _aggregate_links(
        _group_by_tile_pair(
            docs, *_plan_tiles(nodes, buckets, large_clusters, similarity), similarity
        ),
        similarity,
    )
    tile_links = tile_links.union(large_clusters.select("node", "crowd", lit(0)))
    components = connected_components(tile_links.select("node", "other"))
    link_counts = (
        tile_links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )
    linked_nodes = stage(
        nodes.select("node", "gram_set", "first", "count").join(link_counts, "node")
    )

    clusters = linked_nodes.groupBy("component").agg(
        F.min("first").alias("leader"), F.sum("count").alias("class_size")
    )
    clustered_nodes = salted_join(
        linked_nodes.select("gram_set", "component", "links"),
        clusters,
        ["component"],
        "gram_set",
    )
    assignments = nodes.join(clustered_nodes, "gram_set", "left").select(
        "gram_set",
        coalesce("leader", "first").alias("leader"),
        (coalesce("links", lit(0)) + col("count") - 1).alias("n_links"),
        coalesce("class_size", "count").alias("class_size"),
    )
    result = salted_join(
        sketches, assignments, ["gram_set"], "row", sizes=nodes
    ).select(
        "row_key.doc_id",
        col("leader.row_key.doc_id").alias("class_id"),
        "n_links",
        "class_size",
        (col("leader.row") == col("row")).alias("kept"),
        "row_key",
    )
    return result if count_links else result.drop("n_links")


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Find the document pairs that meet the similarity threshold.

    Large groups of near-duplicates produce many pairs; prefer `cluster_similar_documents` in that case.

    Returns:
        The pairs (``doc_id``, ``other_id``, ``jaccard``) between the representatives of distinct n-gram sets, each
        listed once with the smaller id first, and the membership (``doc_id``, ``representative_id``) of every row.
    """
    sketches, nodes = _sketch_documents(docs, similarity)
    tiled_nodes, node_routes = _plan_tiles(
        nodes, _find_shared_buckets(nodes), _create_empty_clusters(nodes), similarity
    )
    pairs = _group_by_tile_pair(
        docs, tiled_nodes, node_routes, similarity
    ).applyInArrow(
        lambda tile_pair: _list_pairs(tile_pair, similarity.threshold),
        "one bigint, two bigint, jaccard double",
    )
    sorted_ids = array_sort(array("one", "two"))
    representatives = nodes.select(
        "gram_set", col("first.row_key.doc_id").alias("representative_id")
    )
    members = salted_join(sketches, representatives, ["gram_set"], "row", sizes=nodes)
    return (
        pairs.select(
            sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "jaccard"
        ),
        members.select("row_key.doc_id", "representative_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per cluster found by `cluster_similar_documents`, preserving all columns."""
    return filter_documents(
        docs, cluster_similar_documents(docs, similarity, count_links=False)
    )


def _sketch_documents(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the n-gram set digest of each row, and one node per distinct set with its LSH buckets."""
    sketch_batches = partial(_sketch_texts, n=similarity.n, banding=similarity.banding)
    schema = f"row_key {ROW_KEY_TYPE}, gram_set binary, n_grams bigint, buckets array<bigint>"
    sketched = docs.select(row_key(), sanitized_text()).mapInArrow(
        sketch_batches, schema
    )
    sketches = stage(sketched.withColumn("row", monotonically_increasing_id()))
    sort_key = struct_of(
        unnamed=isnull("row_key.doc_id"), row_key=col("row_key"), row=col("row")
    )
    nodes = sketches.groupBy("gram_set").agg(
        F.min(sort_key).alias("first"),
        count("*").alias("count"),
        first("n_grams").alias("n_grams"),
        first("buckets").alias("buckets"),
    )
    return sketches.select("row", "row_key", "gram_set"), stage(
        nodes.withColumn("node", col("first.row"))
    )


def _explode_buckets(nodes: DataFrame) -> DataFrame:
    return nodes.select("node", explode("buckets").alias("bucket"))


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return buckets with at least two nodes, with their ``count`` and minimum node id as ``anchor``."""
    bucket_stats = (
        _explode_buckets(nodes)
        .groupBy("bucket")
        .agg(count("*").alias("count"), F.min("node").alias("anchor"))
    )
    return stage(bucket_stats.filter(col("count") > 1))


def _create_empty_clusters(nodes: DataFrame) -> DataFrame:
    return create_literal_frame(
        nodes.sparkSession, {"node": "bigint", "crowd": "bigint"}
    )


def _find_large_clusters(
    docs: DataFrame, nodes: DataFrame, buckets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each ``node`` and its cluster id (``crowd``) for verified connected components larger than a tile.

    Each node samples two of its oversized buckets and is compared within one tile of each. The tiles overlap at
    random, which connects a dense group with two replicas per node. The full search handles any links missed here.
    """
    oversized_buckets = buckets.filter(col("count") > similarity.tile_nodes)
    if oversized_buckets.isEmpty():
        return _create_empty_clusters(nodes)
    members = salted_join(
        _explode_buckets(nodes),
        oversized_buckets.select("bucket"),
        ["bucket"],
        "node",
        sizes=oversized_buckets,
    )
    hash_ordered = sort_array(
        collect_list(struct_of(lot=xxhash64("node", "bucket"), bucket=col("bucket")))
    )
    sampled_buckets = members.groupBy("node").agg(
        F.slice(hash_ordered.bucket, 1, 2).alias("shared")
    )
    candidates = nodes.join(sampled_buckets, "node").select(
        "*", explode("shared").alias("anchor"), lit(_NO_CLUSTER).alias("crowd")
    )
    tiled_nodes = stage(_assign_tiles(stage(candidates), similarity))
    intra_tile_rows = _with_sets(
        tiled_nodes, docs, tiled_nodes, similarity
    ).withColumns({"low": col("tile"), "high": col("tile")})
    components = connected_components(
        _aggregate_links(intra_tile_rows.groupBy("low", "high"), similarity).select(
            "node", "other"
        )
    )
    large_components = stage(
        components.groupBy("component")
        .count()
        .filter(col("count") > similarity.tile_nodes)
    )
    clustered_nodes = salted_join(
        components,
        large_components.select("component"),
        ["component"],
        "node",
        sizes=large_components,
    )
    return stage(clustered_nodes.select("node", col("component").alias("crowd")))


def _plan_tiles(
    nodes: DataFrame,
    buckets: DataFrame,
    large_clusters: DataFrame,
    similarity: SimilarityConfig,
) -> tuple[DataFrame, DataFrame]:
    """Return each candidate with its ``tile``, and its routes to every ``host`` tile it shares a bucket with.

    Each large cluster gets dedicated tiles, which are excluded from the routes of its own members.
    """
    members = salted_join(
        _explode_buckets(nodes),
        buckets.drop("count"),
        ["bucket"],
        "node",
        sizes=buckets,
    )
    node_anchors = members.groupBy("node").agg(
        F.min("anchor").alias("anchor"), collect_list("bucket").alias("shared")
    )
    node_anchors = node_anchors.join(large_clusters, "node", "left").withColumns(
        {
            "anchor": coalesce("crowd", "anchor"),
            "crowd": coalesce("crowd", lit(_NO_CLUSTER)),
        }
    )
    tiled_nodes = stage(
        _assign_tiles(stage(nodes.join(node_anchors, "node")), similarity)
    )

    node_buckets = tiled_nodes.select(
        "node", "crowd", "tile", explode("shared").alias("bucket")
    )
    bucket_tiles = node_buckets.select(
        "bucket", col("crowd").alias("host_crowd"), col("tile").alias("host")
    ).distinct()
    if large_clusters.isEmpty():
        node_routes = salted_join(
            node_buckets.drop("tile"), bucket_tiles, ["bucket"], "node", sizes=buckets
        )
    else:
        node_routes = salted_join(
            node_buckets.drop("tile"),
            _build_tile_routes(stage(bucket_tiles)),
            ["bucket", "crowd"],
            "node",
        )
    return tiled_nodes, node_routes.select("node", "host").distinct()


def _build_tile_routes(bucket_tiles: DataFrame) -> DataFrame:
    """Map each (``bucket``, ``crowd``) to the bucket's ``host`` tiles outside that cluster.

    Nodes that are not in a large cluster are routed to all of the bucket's tiles.
    """
    bucket_clusters = bucket_tiles.select(
        "bucket", col("host_crowd").alias("crowd")
    ).distinct()
    needs_comparison = (col("crowd") == _NO_CLUSTER) | (
        col("crowd") != col("host_crowd")
    )
    return (
        bucket_tiles.join(bucket_clusters, "bucket")
        .filter(needs_comparison)
        .drop("host_crowd")
    )


def _group_by_tile_pair(
    docs: DataFrame,
    tiled_nodes: DataFrame,
    node_routes: DataFrame,
    similarity: SimilarityConfig,
) -> GroupedData:
    """Attach full n-gram sets to the candidates and group them by the tile pair in which they are compared."""
    pair_keys = {"low": least("tile", "host"), "high": greatest("tile", "host")}
    return (
        _with_sets(tiled_nodes.join(node_routes, "node"), docs, tiled_nodes, similarity)
        .withColumns(pair_keys)
        .groupBy(*pair_keys)
    )


def _with_sets(
    visitors: DataFrame,
    docs: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Join full n-gram sets (``grams``) onto ``visitors``, computing them only for candidate documents."""
    candidate_keys = broadcast_if_small(candidates.select("row_key"))
    texts = docs.select(row_key(), sanitized_text()).join(
        candidate_keys, "row_key", "left_semi"
    )
    ngram_sets = texts.mapInArrow(
        partial(_extract_ngrams, n=similarity.n),
        f"row_key {ROW_KEY_TYPE}, grams binary",
    )
    return visitors.drop("shared", "crowd").join(
        ngram_sets.dropDuplicates(["row_key"]), "row_key"
    )


def _assign_tiles(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Hash-partition each (``anchor``, ``crowd``) group into tiles. Any partitioning yields the same links."""
    group_keys = ["anchor", "crowd"]
    load = greatest(
        col("n_grams") / similarity.tile_grams, lit(1 / similarity.tile_nodes)
    )
    tile_counts = candidates.groupBy(*group_keys).agg(
        ceil(F.sum(load.cast("decimal(24,9)"))).cast("bigint").alias("n_tiles")
    )
    tile = xxhash64(*group_keys, pmod(xxhash64("gram_set", "anchor"), "n_tiles"))
    return salted_join(candidates, tile_counts, group_keys, "node").select(
        "node",
        "first.row_key",
        "count",
        "buckets",
        "shared",
        "crowd",
        tile.alias("tile"),
    )


def _aggregate_links(
    tile_pairs: GroupedData, similarity: SimilarityConfig
) -> DataFrame:
    schema = "node bigint, other bigint, links bigint"
    return stage(
        tile_pairs.applyInArrow(
            lambda tile_pair: _aggregate_tile_pair_links(
                tile_pair, similarity.threshold
            ),
            schema,
        )
    )


def _sketch_texts(
    batches: Iterator[pa.RecordBatch], n: int, banding: Banding
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, 2**20):
        ngrams, sizes = hash_ngram_sets(chunk["text"], n)
        yield pa.record_batch(
            {
                "row_key": chunk["row_key"],
                "gram_set": [
                    xxhash.xxh3_128_digest(ngram_set)
                    for ngram_set in np.split(ngrams, np.cumsum(sizes)[:-1])
                ],
                "n_grams": sizes,
                "buckets": to_list_array(
                    compute_band_hashes(ngrams, sizes, banding).ravel(),
                    np.full(len(sizes), banding.bands),
                ),
            }
        )


def _extract_ngrams(
    batches: Iterator[pa.RecordBatch], n: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        yield pa.record_batch(
            {
                "row_key": chunk["row_key"],
                "grams": to_binary_array(*hash_ngram_sets(chunk["text"], n)),
            }
        )


def _verify_candidates(
    tile_pair: pa.Table, threshold: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (row index, match indices, similarities) for each row with later candidates that meet the threshold."""
    blobs = tile_pair["grams"]
    tiles = tile_pair["tile"].to_numpy()
    ngrams = np.frombuffer(b"".join(blobs.to_pylist()), np.uint64)
    sizes = pc.binary_length(blobs).to_numpy() // 8
    buckets = list_values(tile_pair["buckets"]).reshape(len(tile_pair), -1)
    is_same_tile = tile_pair["low"][0] == tile_pair["high"][0]
    for row, jaccard in enumerate(compute_jaccard_similarities(ngrams, sizes)):
        should_compare = is_same_tile | (tiles[row + 1 :] != tiles[row])
        matches = (
            row + 1 + np.flatnonzero(should_compare & (jaccard[row + 1 :] >= threshold))
        )
        matches = matches[(buckets[matches] == buckets[row]).any(axis=1)]
        if len(matches):
            yield row, matches, jaccard[matches]


def _aggregate_tile_pair_links(tile_pair: pa.Table, threshold: float) -> pa.Table:
    """Return each linked node's count of linked documents and the minimum node id reachable within this tile pair."""
    nodes = tile_pair["node"].to_numpy()
    doc_counts = tile_pair["count"].to_numpy()
    link_counts = np.zeros(len(tile_pair), np.int64)
    roots = nodes.copy()
    for row, matches, _ in _verify_candidates(tile_pair, threshold):
        link_counts[row] += doc_counts[matches].sum()
        link_counts[matches] += doc_counts[row]
        match_roots = roots[matches]
        roots_to_merge = np.append(match_roots[match_roots != roots[row]], roots[row])
        if len(roots_to_merge) > 1:
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table(
        {
            "node": nodes[link_counts > 0],
            "other": roots[link_counts > 0],
            "links": link_counts[link_counts > 0],
        }
    )


def _list_pairs(tile_pair: pa.Table, threshold: float) -> pa.Table:
    doc_ids = pc.struct_field(tile_pair["row_key"], "doc_id").combine_chunks()
    schema = pa.schema({"one": pa.int64(), "two": pa.int64(), "jaccard": pa.float64()})
    pair_batches = (
        pa.record_batch(
            [doc_ids.take(np.full(len(matches), row)), doc_ids.take(matches), jaccard],
            schema,
        )
        for row, matches, jaccard in _verify_candidates(tile_pair, threshold)
    )
    return pa.Table.from_batches(pair_batches, schema)
