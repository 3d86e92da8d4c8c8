"""Cluster similar rows using blocking keys, without materializing all pairs in a group.

Rows that share a key form a *block*, identified by its minimum member. Block members are compared
inside tasks, and each task emits one *link count* record per linked row: its number of links and the
minimum node it is connected to within that task. The output is linear in the number of rows, yet
produces the same connected components as the full list of pairs.
"""

from collections.abc import Callable
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
)

from tapewatch.llm.ragged import Ragged
from tapewatch.llm.steps import arrow_schema, to_record_batch, sanitize_text, store
from tapewatch.plans.graphs import connected_components
from tapewatch.plans.joins import join_summary

LINK_COUNTS_SCHEMA = "node bigint, links bigint, peer bigint"

# Blocks are split into parts of about this many rows or bytes of text. A task compares two parts at a time.
PART_ROWS = 512
PART_BYTES = 2**22
# Small blocks are packed into part-sized bundles and compared in batches of about this many rows.
_ROW_BATCH_SIZE = 128
_MATRIX_COLUMNS = 4096
# A block with more parts than this is treated as skewed.
_SKEWED_BLOCK_PARTS = 3

_ALL_PARTS_SQL = "sequence(0L, ceil(load) - 1)"
_ASSIGNED_PARTS_SQL = "sequence(0L, parts_to_meet - 1)"
# A part, its parent and its children in a 32-ary tree over all parts of the block.
_RELATED_PARTS_SQL = """filter(
    array_union(array(part, (part - 1) div 32), sequence(32 * part + 1, 32 * part + 32)), other -> other < load)"""

# Takes texts and a boolean matrix of candidate pairs, and returns the mask of verified links.
type Linked = Callable[[pa.Array, np.ndarray], np.ndarray]
# Finds disjoint cliques (fully linked groups) in skewed blocks and returns their link counts (`LINK_COUNTS_SCHEMA`).
type FindCliques = Callable[[DataFrame], DataFrame]


def filter_shared_keys(entries: DataFrame, member_column: str) -> DataFrame:
    """Keep `entries` whose `key` is shared by multiple distinct members, adding the minimum member as `leader`."""
    member_bounds = entries.groupBy("key").agg(
        F.min(member_column).alias("leader"), F.max(member_column).alias("last")
    )
    return join_summary(
        entries,
        store(member_bounds.where("leader < last").drop("last")),
        ["key"],
        "inner",
    )


def merge_overlapping_blocks(memberships: DataFrame) -> DataFrame:
    """Aggregate (label, block) rows into an array of merged `blocks` per `label`.

    A large group of near-duplicates collides on many keys, producing several blocks with nearly the same
    members. If most of a block's members have the same minimum block, it is merged into that one. This
    preserves every candidate pair and avoids shuffling and comparing the group once per block.
    """

    def collect_blocks(df: DataFrame) -> DataFrame:
        return df.groupBy("label").agg(collect_set("block").alias("blocks"))

    exploded = store(collect_blocks(memberships)).selectExpr(
        "label", "array_min(blocks) AS least", "explode(blocks) AS block"
    )
    votes = exploded.groupBy("block", "least").count()
    merge_targets = votes.groupBy("block").agg(
        expr("if(2 * max(count) > sum(count), max_by(least, count), block) AS target")
    )
    with_targets = join_summary(
        exploded, store(merge_targets.where("target <> block")), ["block"]
    )
    return collect_blocks(with_targets.withColumn("block", coalesce("target", "block")))


def compare_in_blocks(
    members: DataFrame, verify_pairs: Linked, find_cliques: FindCliques | None = None
) -> DataFrame:
    """Evaluate each pair of `members` sharing a block exactly once and return the materialized link counts.

    Each member has a unique `node`, the number of `copies` it represents, a `text` and an array of
    `blocks`. Parts of a large block are compared pairwise in separate tasks, so no task holds the whole block.
    Link counts within a clique follow from its size, so a skewed block's largest is compared only to rows outside it.
    """
    partitioned, max_load = _partition_blocks(members)
    if find_cliques is None or max_load <= _SKEWED_BLOCK_PARTS:
        return _compare_parts(partitioned, _ALL_PARTS_SQL, verify_pairs)
    is_skewed = col("load") > _SKEWED_BLOCK_PARTS
    cliques = find_cliques(partitioned.where(is_skewed))
    assignments = _repartition_skewed_blocks(
        partitioned.where(is_skewed), cliques.selectExpr("node", "peer AS component")
    )
    with_cliques = partitioned.join(
        cliques.select("node", "peer"), "node", "left"
    ).withColumn("clique", coalesce("peer", "node"))
    regular_rows = with_cliques.where(~is_skewed).withColumn(
        "parts_to_meet", ceil("load")
    )
    skewed_rows = (
        with_cliques.where(is_skewed).drop("part").join(assignments, ["node", "block"])
    )
    return _compare_parts(
        regular_rows.unionByName(skewed_rows),
        _ASSIGNED_PARTS_SQL,
        verify_pairs,
        apart_in="clique",
    ).unionByName(cliques)


def find_components_in_blocks(members: DataFrame, verify_pairs: Linked) -> DataFrame:
    """Return the `component` of each linked `node`, identical to the one implied by `compare_in_blocks`.

    Rows already known to be connected need no comparison. Parts of a skewed block are first compared only
    along tree edges, which merges near-duplicates into one core component. Rows outside the core are then
    compared with all others. The cost for a large group of near-duplicates is thus linear, not quadratic.
    """
    partitioned, max_load = _partition_blocks(members)
    link_counts = _compare_parts(
        partitioned,
        f"if(load > {_SKEWED_BLOCK_PARTS}, {_RELATED_PARTS_SQL}, {_ALL_PARTS_SQL})",
        verify_pairs,
    )
    components = connected_components(link_counts)
    if max_load <= _SKEWED_BLOCK_PARTS:
        return components
    skewed_rows = partitioned.where(f"load > {_SKEWED_BLOCK_PARTS}").drop("part")
    assignments = _repartition_skewed_blocks(skewed_rows, components)
    if assignments.isEmpty():
        return components
    extra_link_counts = _compare_parts(
        skewed_rows.join(assignments, ["node", "block"]),
        _ASSIGNED_PARTS_SQL,
        verify_pairs,
    )
    return connected_components(link_counts.unionByName(extra_link_counts))


def _partition_blocks(members: DataFrame) -> tuple[DataFrame, float]:
    """Return one row per member and `block`, with its `part` and block `load` (size in parts), and the maximum load."""
    exploded = members.select(
        "node",
        "copies",
        sanitize_text("text").alias("text"),
        "blocks",
        explode("blocks").alias("block"),
    ).withColumn(
        "weight", greatest(octet_length("text") / PART_BYTES, lit(1 / PART_ROWS))
    )
    loads = store(exploded.groupBy("block").agg(F.sum("weight").alias("load")))
    total_load, max_load = (
        load or 0 for load in loads.agg(F.sum("load"), F.max("load")).first()
    )
    partitioned = join_summary(exploded, loads, ["block"], "inner").selectExpr(
        "*",
        "pmod(xxhash64(node), ceil(load)) AS part",
        f"pmod(block, {int(total_load) + 1}) AS bundle",
    )
    return partitioned, max_load


def _repartition_skewed_blocks(
    skewed_rows: DataFrame, components: DataFrame
) -> DataFrame:
    """Repartition skewed blocks with multiple components, putting the largest component (the core) in the last parts.

    Returns each `node` and `block` with its `part` and `parts_to_meet`: non-core parts for core rows, otherwise all.
    """
    memberships = skewed_rows.select("node", "block", "weight").join(
        components, "node", "left"
    )
    memberships = store(
        memberships.withColumn("component", coalesce("component", "node"))
    )
    component_loads = memberships.groupBy("block", "component").agg(
        F.sum("weight").alias("load")
    )
    cores = component_loads.groupBy("block").agg(
        expr("max_by(component, load) AS core"),
        expr("ceil(max(load)) AS core_parts"),
        expr("ceil(sum(load) - max(load)) AS outer_parts"),
    )
    assignments = join_summary(
        memberships, store(cores.where("outer_parts > 0")), ["block"], "inner"
    ).selectExpr(
        "node",
        "block",
        "if(component = core, outer_parts + pmod(xxhash64(node), core_parts), pmod(xxhash64(node), outer_parts)) part",
        "outer_parts + if(component = core, 0, core_parts) AS parts_to_meet",
    )
    return store(assignments, superseding=memberships)


def _compare_parts(
    partitioned: DataFrame,
    target_parts_sql: str,
    verify_pairs: Linked,
    apart_in: str = "node",
) -> DataFrame:
    """Compare each part with those in the SQL array `target_parts_sql` and return the materialized link counts.

    The pairing of parts must be symmetric. Two rows are compared only if they differ in the `apart_in` column.
    """
    tiles = partitioned.withColumn(
        "facing", explode(expr(target_parts_sql))
    ).selectExpr(
        "if(load > 1, xxhash64(block, least(part, facing), greatest(part, facing)), bundle) AS tile",
        "filter(blocks, other -> other < block) AS earlier",
        *dict.fromkeys(("node", "copies", "text", "block", "part", "facing", apart_in)),
    )
    schema = arrow_schema(LINK_COUNTS_SCHEMA)

    def count_links(batch: pa.Table) -> pa.RecordBatch:
        block, part, target_part, group = (
            batch[name].to_numpy() for name in ("block", "part", "facing", apart_in)
        )
        is_target = (part[:, None] == target_part) & (group[:, None] != group)
        # A pair that shares several blocks is compared only in the one with the lowest id.
        shares_earlier_block = (
            overlaps(Ragged.of_lists(batch["earlier"].combine_chunks())) > 0
        )
        candidates = np.triu(
            (block[:, None] == block) & is_target & is_target.T & ~shares_earlier_block,
            1,
        )
        accumulator = LinkAccumulator(
            batch["node"].to_numpy(), batch["copies"].to_numpy()
        )
        accumulator.add(
            *np.nonzero(verify_pairs(batch["text"].combine_chunks(), candidates))
        )
        return to_record_batch(accumulator.columns(), schema)

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block")
        _, block_starts = np.unique(tile["block"].to_numpy(), return_index=True)
        batch_starts = block_starts[
            np.diff(block_starts // _ROW_BATCH_SIZE, prepend=-1) > 0
        ].tolist()
        return pa.Table.from_batches(
            [
                count_links(tile[start:end])
                for start, end in pairwise([*batch_starts, len(tile)])
            ]
        )

    return store(tiles.groupBy("tile").applyInArrow(compare_tile, LINK_COUNTS_SCHEMA))


def with_clusters(
    df: DataFrame, id_column: str, digest_groups: DataFrame, link_counts: DataFrame
) -> DataFrame:
    """Add `n_links` and `component_id` to `df` and drop its `digest` column.

    `digest_groups` has one row per linkable digest, with its minimum id as `node` and its number of
    `copies`, which all link to each other. A row with any other digest forms a singleton cluster.
    """
    links = (
        link_counts.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(connected_components(link_counts), "node")
    )
    clustered = digest_groups.join(links, "node", "left").selectExpr(
        "digest",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(component, node) AS component_id",
    )
    defaults = {
        "n_links": coalesce("n_links", lit(0)),
        "component_id": coalesce("component_id", id_column),
    }
    return (
        join_summary(df, store(clustered.where("n_links > 0")), ["digest"])
        .withColumns(defaults)
        .drop("digest")
    )


class LinkAccumulator:
    """Tracks link counts and connected components (union-find) for the rows in a single task."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray):
        self._nodes, self._copies = nodes, copies
        self._links = np.zeros(len(nodes), np.int64)
        self._roots = np.arange(len(nodes))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record a link for each pair of row indices in `left` and `right`. No pair may be added twice."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        while (roots_differ := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[roots_differ]]
            right = self._roots[right[roots_differ]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                self._roots, grandparents := self._roots[self._roots]
            ):
                self._roots = grandparents

    def columns(self) -> list[np.ndarray]:
        """Return the `LINK_COUNTS_SCHEMA` columns for rows with at least one link."""
        min_nodes = self._nodes.copy()
        np.minimum.at(min_nodes, self._roots, self._nodes)
        has_links = self._links > 0
        return [
            self._nodes[has_links],
            self._links[has_links],
            min_nodes[self._roots[has_links]],
        ]


def overlaps(sets: Ragged) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes of `sets`. Only off-diagonal entries are meaningful."""
    _, codes, value_counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    shared_idx = np.flatnonzero(value_counts[codes] > 1)
    shared_idx = shared_idx[np.argsort(codes[shared_idx])]
    rows = sets.owners[shared_idx]
    columns = (np.cumsum(value_counts > 1) - 1)[codes[shared_idx]]
    intersection = np.zeros((len(sets.counts),) * 2, np.int64)
    for offset in range(0, np.count_nonzero(value_counts > 1), _MATRIX_COLUMNS):
        low, high = np.searchsorted(columns, [offset, offset + _MATRIX_COLUMNS])
        incidence = np.zeros(
            (len(sets.counts), columns[high - 1] - offset + 1), np.float32
        )
        incidence[rows[low:high], columns[low:high] - offset] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    return intersection


def filter_by_jaccard(
    sets: Ragged, candidates: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Keep the `candidates` whose Jaccard similarity is at least `threshold`, using exact integer arithmetic."""
    has_candidate = candidates.any(axis=0) | candidates.any(axis=1)
    intersection = overlaps(sets.where(np.repeat(has_candidate, sets.counts)))
    union = sets.counts[:, None] + sets.counts - intersection
    return candidates & (
        intersection * threshold.denominator >= union * threshold.numerator
    )


def as_ratio(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction, such as 0.9 to 9/10."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(10**6)
