"""Connected components, in a number of iterations logarithmic in the component size.

Each iteration is checkpointed to truncate lineage, so executor loss recomputes at most one.
"""

from pyspark.sql import DataFrame

from starloom.functions.sql import exprs, project
from starloom.operators.joins import lookup
from starloom.sources.scratch import CheckpointFn, checkpoint


def connected_components(
    edges: DataFrame, checkpoint_fn: CheckpointFn = checkpoint
) -> DataFrame:
    """Label the nodes of undirected ``node, other`` edges with their component's minimum node.

    Returns ``node, component`` for every node except the minimum of each component. This is the
    alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), which never increases the number of edges.
    """
    oriented_edges = project(
        edges, node="greatest(node, other)", other="least(node, other)"
    )
    current_edges = checkpoint_fn(oriented_edges.filter("node <> other").distinct())
    while not _is_forest_of_stars(current_edges):
        current_edges = checkpoint_fn(_small_star(_large_star(current_edges)))
    return project(current_edges, "node", component="other")


def _with_min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(*exprs(least="min(other)"))
    return lookup(
        edges, min_neighbours, {node_col: "node"}, ["least"], otherwise=node_col
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    return project(_with_min_neighbour(edges, "other"), "node", other="least")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node's smaller neighbours to its minimum neighbour."""
    rewired_edges = project(
        _with_min_neighbour(edges, "node"),
        node="IF(other = least, node, other)",
        other="least",
    )
    return rewired_edges.distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or has exactly one edge, to a centre."""
    endpoints = edges.selectExpr("stack(2, node, 1, other, 0) AS (node, outgoing)")
    degrees = endpoints.groupBy("node").agg(
        *exprs(outgoing="sum(outgoing)", degree="count(*)")
    )
    return degrees.filter("outgoing > 0 AND degree > 1").isEmpty()
