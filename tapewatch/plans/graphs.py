"""Graph algorithms built on joins and aggregations. No step collects a node's full adjacency list."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr

from tapewatch.plans.joins import join_on_hash
from tapewatch.sources.scratch import materialize

_ITERATIONS_PER_CHECK = 4


def symmetrize_edges(
    edges: DataFrame, src_col: str, dst_col: str, *extra_cols: str
) -> DataFrame:
    """Expand each undirected edge into two directed (`node`, `peer`) rows."""
    forward = f"struct({src_col} AS node, {dst_col} AS peer)"
    reverse = f"struct({dst_col} AS node, {src_col} AS peer)"
    return edges.selectExpr(f"inline(array({forward}, {reverse}))", *extra_cols)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the (`node`, `peer`) edges with the minimum node of its `component`, ignoring self-loops.

    Uses the alternating large-star/small-star algorithm (Kiveris et al., 2014): edges point from the
    larger node to the smaller, and each iteration reconnects both endpoints to their minimum neighbours.
    The edge count never grows, small components converge in one or two iterations, and even a long
    chain needs only a logarithmic number.
    """
    oriented = edges.where("node <> peer").selectExpr(
        "greatest(node, peer) AS node", "least(node, peer) AS component"
    )
    links = materialize(oriented.distinct())
    while not _is_star_forest(links):
        min_neighbours = _find_min_neighbours(links).withColumnRenamed(
            "node", "component"
        )
        large_star = join_on_hash(links, min_neighbours, ["component"], "left")
        large_star = large_star.selectExpr(
            "node", "coalesce(lowest, component) AS component"
        )
        small_star = join_on_hash(
            large_star, _find_min_neighbours(large_star), ["node"]
        )
        small_star = small_star.selectExpr(
            "if(component = lowest, node, component) AS node", "lowest AS component"
        )
        links = materialize(small_star.distinct(), superseding=links)
    return links.unionByName(
        links.selectExpr("component AS node", "component").distinct()
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("component").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every source node appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, component, false) AS (node, starts)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("any(starts) AND count(*) > 1 AS unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def find_directed_triangles(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find all cycles `x` -> `y` -> `z` -> `x` among the distinct (`source`, `target`) edges of each key.

    Each cycle is found once, from its lowest-degree node. This avoids joining a hub's incoming
    and outgoing edges, which bounds the work at O(edges ** 1.5).
    """
    endpoints = edges.select(*keys, explode(array("source", "target")).alias("node"))
    degrees = endpoints.groupBy(*keys, "node").count()
    with_degrees = edges
    for endpoint in ("source", "target"):
        endpoint_degrees = degrees.withColumnsRenamed(
            {"node": endpoint, "count": f"{endpoint}_degree"}
        )
        with_degrees = join_on_hash(
            with_degrees, endpoint_degrees, [*keys, endpoint], "left"
        )
    source_ranks_lower = expr(
        "source_degree < target_degree OR (source_degree = target_degree AND source < target)"
    )

    outgoing = with_degrees.where(source_ranks_lower).selectExpr(
        *keys, "source AS x", "target AS y"
    )
    incoming = with_degrees.where(~source_ranks_lower).selectExpr(
        *keys, "source AS z", "target AS x"
    )
    closing = edges.selectExpr(*keys, "source AS y", "target AS z")
    return join_on_hash(
        outgoing.join(incoming, [*keys, "x"]), closing, [*keys, "y", "z"], "left_semi"
    )


def propagate_values(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Solve ``value = (1 - damping) * own + damping * weighted mean of the peers' values``.

    `edges` is a `symmetrize_edges` table with a `weight` and the positive `own` value of its `node`.
    Returns one `value` per `node`, with a relative error of at most `tolerance`.

    Each iteration is one join and one aggregation. Over-relaxation (the stationary form of Chebyshev
    acceleration) roughly halves the iteration count. The loop stops when every node's residual,
    relative to its constant term, is within `tolerance`, which bounds the error of its value.
    """
    relaxation_factor = 2 / (1 + math.sqrt(1 - damping**2))
    nodes = edges.groupBy("node").agg(F.max("own").alias("own"))
    # Zero-weight self-loops let the same join fetch each node's own previous estimates.
    self_loops = nodes.selectExpr("node", "node AS peer", "0L AS weight", "own")
    edges = materialize(
        edges.select("node", "peer", "weight", "own").unionByName(self_loops)
    )

    def run_iteration(state: DataFrame) -> DataFrame:
        peers = state.selectExpr("node AS peer", "estimate", "previous")
        grouped = join_on_hash(edges, peers, ["peer"]).groupBy("node")
        return grouped.agg(
            expr(f"{1 - damping}D * max(own) AS base"),
            expr(f"{damping}D * sum(weight * estimate) / sum(weight) AS spread"),
            expr("max(if(node = peer, estimate, NULL)) AS latest"),
            expr("max(if(node = peer, previous, NULL)) AS older"),
        ).selectExpr(
            "node",
            f"older + {relaxation_factor}D * (base + spread - older) AS estimate",
            "latest AS previous",
            "base + spread AS value",
            "abs(base + spread - latest) / base AS residual",
        )

    state = edges.where("node = peer").selectExpr(
        "node", "own AS estimate", "own AS previous"
    )
    while True:
        next_state = state
        for _ in range(_ITERATIONS_PER_CHECK):
            next_state = run_iteration(next_state)
        state = materialize(next_state, superseding=state)
        if state.where(col("residual") > tolerance).isEmpty():
            return state.select("node", "value")
