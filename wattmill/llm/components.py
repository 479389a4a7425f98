"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    xxhash64,
)

from wattmill.llm.staging import stage
from wattmill.operators.frames import struct_of
from wattmill.operators.skew import salted_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``node``, ``other``) with a ``component``, a representative node's id."""
    return _contract_graph(edges, level=0)


def _contract_graph(edges: DataFrame, level: int) -> DataFrame:
    """Merge each node into its lowest-ranked neighbour (or itself), then recurse on the contracted graph.

    The first level ranks nodes by id, which resolves star graphs centred on their smallest node in one pass. Later
    levels rank by a per-level hash, so that even a path graph shrinks by a constant factor each time.
    """
    directed_edges = [
        struct_of(node=col(src), other=col(dst))
        for src, dst in (("node", "other"), ("other", "node"))
    ]
    ranks = {
        endpoint: xxhash64(endpoint, lit(level)) if level else col(endpoint)
        for endpoint in ("node", "other")
    }
    ranked = [
        struct_of(rank=rank, id=col(endpoint)) for endpoint, rank in ranks.items()
    ]
    neighbours = edges.select(inline(array(*directed_edges))).groupBy("node")
    parents = stage(
        neighbours.agg(
            F.min(least(*ranked)).id.alias("component"), count("*").alias("count")
        )
    )

    def relabel_and_swap(df: DataFrame) -> DataFrame:
        joined = salted_join(
            df, parents.drop("count"), ["node"], "other", sizes=parents
        )
        return joined.select(
            col("other").alias("node"), col("component").alias("other")
        )

    contracted_edges = stage(
        relabel_and_swap(relabel_and_swap(edges)).filter("node != other").distinct()
    )
    if contracted_edges.isEmpty():
        return parents.drop("count")
    roots = _contract_graph(contracted_edges, level + 1).toDF("component", "root")
    with_roots = salted_join(
        parents.drop("count"), roots, ["component"], "node", "left"
    )
    return stage(
        with_roots.select("node", coalesce("root", "component").alias("component"))
    )
