"""Find cliques of near-duplicates within a candidate block without pairwise comparisons.

A block's *centroid* is the set of shingles that occur in a majority of its members. Two members that
contain ``a`` and ``b`` of its ``c`` shingles share at least ``a + b - c``. Checking this lower bound
against the similarity threshold reduces to an independent condition on each member, so the members that
satisfy it form a *clique*. The bound holds for any centroid; a poor one only yields a smaller clique
and leaves more pairs to compare.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.ragged import Ragged, to_list_array
from tapewatch.llm.steps import map_texts, store
from tapewatch.plans.joins import join_summary


def find_jaccard_cliques(
    block_members: DataFrame,
    shingle_fn: Callable[[pa.Array], Ragged],
    threshold: Fraction,
) -> DataFrame:
    """Return each `node` in a clique, its number of `links` within it, and the clique's minimum node as `peer`.

    `block_members` has one row per `node` and `block`, with its `text`, duplicate count (`copies`) and
    `part` of the block. The centroid is computed from the first part, whose size is bounded, and all parts
    are compared against it. A node close to several centroids is assigned to the lowest block id.
    """

    def compute_centroid(sample: pa.Table) -> pa.Table:
        shingles, doc_freqs = np.unique(
            shingle_fn(sample["text"].combine_chunks()).values, return_counts=True
        )
        centroid = shingles[2 * doc_freqs > len(sample)].view(np.int64)
        return pa.table(
            {
                "block": sample["block"][:1],
                "centre": to_list_array(centroid, [len(centroid)]),
            }
        )

    def filter_near_centroid(chunk: pa.RecordBatch) -> list:
        is_close = close_to_centres(
            shingle_fn(chunk["text"]), Ragged.of_lists(chunk["centre"]), threshold
        )
        return [chunk[name].filter(is_close) for name in ("node", "copies", "block")]

    block_samples = (
        block_members.where("part = 0").select("block", "text").groupBy("block")
    )
    centroids = store(
        block_samples.applyInArrow(
            compute_centroid, "block bigint, centre array<bigint>"
        )
    )
    with_centroids = join_summary(
        block_members.select("node", "copies", "block", "text"),
        centroids,
        ["block"],
        "inner",
    )
    close_nodes = map_texts(
        with_centroids, filter_near_centroid, "node bigint, copies bigint, block bigint"
    )
    close_nodes = store(
        close_nodes.groupBy("node", "copies").agg(F.min("block").alias("block")),
        superseding=centroids,
    )
    clique_totals = close_nodes.groupBy("block").agg(
        F.min("node").alias("peer"), F.sum("copies").alias("total")
    )
    clique_members = join_summary(close_nodes, clique_totals, ["block"], "inner").where(
        "total > copies"
    )
    return store(
        clique_members.selectExpr("node", "total - copies AS links", "peer"),
        superseding=close_nodes,
    )


def close_to_centres(
    shingle_sets: Ragged, centroids: Ragged, threshold: Fraction
) -> np.ndarray:
    """Return a mask of the sets close enough to their centroid that any two sharing it must meet `threshold`."""
    pairs = zip(shingle_sets.rows(), centroids.rows())
    overlaps = np.array(
        [
            len(np.intersect1d(shingles.view(np.int64), centroid, assume_unique=True))
            for shingles, centroid in pairs
        ]
    )
    # A Jaccard similarity of p / q means the intersection is p / (p + q) of the sum of the two set sizes.
    p, q = threshold.as_integer_ratio()
    return (2 * overlaps - centroids.counts) * (p + q) >= 2 * p * shingle_sets.counts
