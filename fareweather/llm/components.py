"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from fareweather.frames import materialize, named
from fareweather.llm.hot_keys import with_group_totals


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return (node, parent) rows, where parent is the minimum node ID in the component.

    ``raw_edges`` has two ID columns in either order and may contain duplicates. Self-loops and
    edges with a null endpoint are ignored. A component's minimum node has no row of its own.

    The number of iterations is logarithmic in the graph size. An iteration never increases the
    edge count or collects a node's adjacency list, and its result is checkpointed.
    """
    edges = raw_edges.toDF("a", "b").filter("a != b")
    edges = materialize(
        edges.select(named(node="greatest(a, b)", parent="least(a, b)")).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, parent, parent, node) AS (centre, neighbour)"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = with_group_totals(
        _symmetrize_edges(edges), ["centre"], "neighbour", low="min(neighbour)"
    )
    larger_df = neighbours_df.filter("neighbour > centre")
    return larger_df.select(
        named(node="neighbour", parent="least(centre, low)")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours_df = with_group_totals(edges, ["node"], "parent", low="min(parent)")
    return neighbours_df.select(
        named(node="if(parent = low, node, parent)", parent="low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has no other neighbour."""
    node_stats_df = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(*named(low="min(neighbour)", degree="count(*)"))
    )
    return node_stats_df.filter("low < centre AND degree > 1").count() == 0
