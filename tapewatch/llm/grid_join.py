"""Near-duplicate detection for embeddings using the epsilon grid order join (Boehm et al., 2001).

Unit vectors with a cosine similarity of at least `threshold` are within a distance `epsilon`, and so
are their projections onto the leading principal axes. After sorting by cell in a grid of that width,
vectors that are close in sort order are close in space. Two intervals of the sorted vectors are joined
by recursive splitting, and are pruned as soon as their bounding boxes are more than `epsilon` apart.

The upper levels of the recursion are DataFrame joins on bounding boxes; the lower levels run inside tasks.
The join is exact. Pruning depends on how much variance the leading axes explain: for vectors spread
evenly over many dimensions, the cost approaches an all-pairs comparison within each group.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from tapewatch.llm.linking import LINK_COUNTS_SCHEMA, LinkAccumulator, with_clusters
from tapewatch.llm.ragged import Ragged, to_list_array, concat_ranges
from tapewatch.llm.steps import arrow_schema, to_record_batch, deduplicate_by_id, store
from tapewatch.plans.joins import join_on_hash
from tapewatch.sources.scratch import release

# Each task joins two blocks of BLOCK_ROWS vectors (a power of two), using leaf-sized matrix multiplications.
BLOCK_ROWS = 4096
LEAF_ROWS = 256
# Number of children per interval above the block level.
FAN_OUT = 32
# PCA uses at most this many leading coordinates, which bounds the moment matrix collected to the driver.
MAX_FITTED_COORDINATES = 1024

# Tolerance added to the pruning distance so that rounding cannot drop a pair exactly at the threshold.
_ROUNDING_MARGIN = 1e-6
# monotonically_increasing_id stores the row offset within its partition in this many low bits.
_ROW_BITS = 33


def embedding_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    within: Sequence[str] = (),
    grid_dimensions: int = 8,
) -> DataFrame:
    """Link rows whose `embedding` cosine similarity is at least `threshold`, computed in double precision.

    Returns each row's `vec_id`, `n_links` to other rows, `component_id` (the minimum vec_id in its
    connected component), and `kept`, which is true for the row with that minimum id.

    Rows are compared only if their `within` columns are equal and non-null and their vectors have the
    same length. Vectors that are null, empty or zero, or contain a null or non-finite value, are never
    linked. Identical vectors are collapsed before the join. Rows with a null vec_id are dropped, the rest
    are deduplicated by vec_id, and other columns are ignored. Empty input returns an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"a cosine lies between -1 and 1, unlike {threshold}")
    df = deduplicate_by_id(vectors, "vec_id", ["embedding", *within])
    is_valid = expr(
        "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
    )
    for column in within:
        is_valid &= col(column).isNotNull()
    group_key = xxhash64(size("embedding"), *within)
    digest = when(
        is_valid,
        array(*[xxhash64(lit(seed), group_key, "embedding") for seed in (1, 2)]),
    )
    df = df.select(
        col("vec_id").cast("bigint"),
        "embedding",
        group_key.alias("group"),
        digest.alias("digest"),
    )

    distinct_vectors = df.where("digest IS NOT NULL").groupBy(
        "digest", "group", "embedding"
    )
    distinct_vectors = store(
        distinct_vectors.agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
    )
    epsilon = math.sqrt(2 - 2 * threshold) + _ROUNDING_MARGIN
    axes = _principal_axes(distinct_vectors, grid_dimensions)
    sorted_df = store(_sort_by_grid_cell(distinct_vectors, axes, epsilon))
    link_counts = _join_blocks(
        sorted_df,
        _find_candidate_block_pairs(sorted_df, axes.shape[1], epsilon),
        threshold,
        epsilon,
    )
    release(sorted_df)
    clustered = with_clusters(
        df.select("vec_id", "digest"), "vec_id", distinct_vectors, link_counts
    )
    return clustered.withColumn("kept", expr("vec_id = component_id"))


def _unit_vectors(embeddings: pa.Array, width: int) -> np.ndarray:
    """L2-normalize each vector, then truncate or zero-pad it to `width` coordinates."""
    vectors = Ragged.of_lists(embeddings)
    values = vectors.values.astype(np.float64)
    # Scale by the largest absolute value first so that squaring does not overflow or underflow.
    values /= np.repeat(
        np.maximum.reduceat(np.abs(values), vectors.starts), vectors.counts
    )
    values /= np.repeat(
        np.sqrt(np.add.reduceat(values**2, vectors.starts)), vectors.counts
    )
    matrix = np.zeros((len(embeddings), width))
    lengths = np.minimum(vectors.counts, width)
    matrix[np.arange(width) < lengths[:, None]] = values[
        concat_ranges(vectors.starts, lengths)
    ]
    return matrix


def _principal_axes(vectors: DataFrame, count: int) -> np.ndarray:
    """Return up to `count` leading principal axes of all vectors, as the columns of a matrix."""
    width = min(
        vectors.agg(F.max(size("embedding"))).first()[0] or 1, MAX_FITTED_COORDINATES
    )

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((width + 1, width + 1))
        for batch in batches:
            augmented = np.column_stack(
                [np.ones(len(batch)), _unit_vectors(batch["embedding"], width)]
            )
            moments += augmented.T @ augmented
        yield pa.record_batch(
            {"cell": np.flatnonzero(moments), "product": moments[moments != 0]}
        )

    partial_sums = vectors.select("embedding").mapInArrow(
        compute_moments, "cell bigint, product double"
    )
    totals = (
        partial_sums.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    )
    moments = np.zeros((width + 1, width + 1))
    moments.flat[totals["cell"].to_numpy()] = totals["product"].to_numpy()
    scatter = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / max(
        moments[0, 0], 1
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :count]


def _sort_by_grid_cell(
    vectors: DataFrame, axes: np.ndarray, epsilon: float
) -> DataFrame:
    """Sort vectors by group and grid cell, adding their projected `point` and sort `position`."""

    @arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        points = _unit_vectors(embeddings, len(axes)) @ axes
        return to_list_array(points.ravel(), np.full(len(points), axes.shape[1]))

    projected = vectors.select(
        "group", "node", "copies", "embedding", project("embedding").alias("point")
    )
    sort_keys = [
        "group",
        *[floor(col("point")[axis] / epsilon) for axis in range(axes.shape[1])],
        "node",
    ]
    sorted_df = projected.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_df.withColumn("position", monotonically_increasing_id())


def _find_candidate_block_pairs(
    sorted_df: DataFrame, dimensions: int, epsilon: float
) -> DataFrame:
    """Return each group's block pairs (`one` <= `other`) whose bounding boxes are within `epsilon`.

    The search is top-down, so block pairs from distant intervals are never generated.
    """
    axes = range(dimensions)
    bbox_aggs = [
        expr(f"{bound}({bound}_{axis}) AS {bound}_{axis}")
        for bound in ("min", "max")
        for axis in axes
    ]
    point_bounds = [
        f"point[{axis}] AS {bound}_{axis}" for bound in ("min", "max") for axis in axes
    ]
    blocks = sorted_df.selectExpr(
        "group", f"position div {BLOCK_ROWS} AS block", *point_bounds
    )
    blocks = store(blocks.groupBy("group", "block").agg(*bbox_aggs))

    # Positions have large gaps between partitions. Compact the block ids to keep the tree of intervals shallow.
    id_stride = 2**_ROW_BITS // BLOCK_ROWS
    dense_stride = (blocks.agg(F.max(col("block") % id_stride)).first()[0] or 0) + 1
    blocks = blocks.withColumn(
        "number", expr(f"block div {id_stride} * {dense_stride} + block % {id_stride}")
    )
    max_block_number = blocks.agg(F.max("number")).first()[0] or 0
    span = FAN_OUT
    while span <= max_block_number:
        span *= FAN_OUT

    gaps = [
        f"greatest(0, a.min_{axis} - b.max_{axis}, b.min_{axis} - a.max_{axis})"
        for axis in axes
    ]
    within_epsilon = f"{' + '.join(f'pow({gap}, 2)' for gap in gaps)} <= {epsilon**2}D"
    pairs = blocks.selectExpr("group", "0L AS one", "0L AS other").distinct()
    while span > 1:
        span //= FAN_OUT
        intervals = blocks.groupBy("group", expr(f"number div {span} AS id")).agg(
            *bbox_aggs
        )
        children = intervals.groupBy("group", expr(f"id div {FAN_OUT} AS parent"))
        children = children.agg(
            collect_list(struct(*intervals.columns[1:])).alias("children")
        )
        expanded = pairs
        for side in ("one", "other"):
            expanded = join_on_hash(
                expanded,
                children.toDF("group", side, f"{side}_children"),
                ["group", side],
            )
        expanded = expanded.withColumn("a", explode("one_children")).withColumn(
            "b", explode("other_children")
        )
        candidates = expanded.where(f"a.id <= b.id AND {within_epsilon}").selectExpr(
            "group", "a.id AS one", "b.id AS other"
        )
        pairs = store(candidates, superseding=pairs)
    return pairs.selectExpr(
        "group",
        *[
            f"{side} div {dense_stride} * {id_stride} + {side} % {dense_stride} AS {side}"
            for side in ("one", "other")
        ],
    )


def _join_blocks(
    sorted_df: DataFrame, block_pairs: DataFrame, threshold: float, epsilon: float
) -> DataFrame:
    """Join each block pair within a single task and return the materialized link counts (`LINK_COUNTS_SCHEMA`)."""
    schema = arrow_schema(LINK_COUNTS_SCHEMA)

    def join_block_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        embeddings = table["embedding"].combine_chunks()
        normalized = _unit_vectors(embeddings, len(embeddings[0]))
        points = Ragged.of_lists(table["point"].combine_chunks()).values.reshape(
            len(table), -1
        )
        block_ids = table["block"].to_numpy()
        split_idx = np.count_nonzero(block_ids == block_ids[0])
        left_block = range(split_idx)
        right_block = range(split_idx, len(table)) or range(split_idx)
        accumulator = LinkAccumulator(
            table["node"].to_numpy(), table["copies"].to_numpy()
        )
        for left, right in find_candidate_leaf_pairs(
            points, left_block, right_block, epsilon
        ):
            is_similar = (
                normalized[left.start : left.stop]
                @ normalized[right.start : right.stop].T
                >= threshold
            )
            left_idx, right_idx = np.nonzero(
                np.triu(is_similar, 1) if left == right else is_similar
            )
            accumulator.add(left_idx + left.start, right_idx + right.start)
        return pa.Table.from_batches([to_record_batch(accumulator.columns(), schema)])

    exploded_pairs = block_pairs.withColumn(
        "block", explode(array_distinct(array("one", "other")))
    )
    blocked = sorted_df.withColumn("block", expr(f"position div {BLOCK_ROWS}"))
    return store(
        blocked.join(exploded_pairs, ["group", "block"])
        .groupBy("group", "one", "other")
        .applyInArrow(join_block_pair, LINK_COUNTS_SCHEMA)
    )


def find_candidate_leaf_pairs(
    points: np.ndarray, left: range, right: range, epsilon: float
) -> Iterator[tuple[range, range]]:
    """Recursively bisect two equal or disjoint intervals of `points`, yielding leaf pairs within `epsilon`."""
    a = points[left.start : left.stop]
    b = points[right.start : right.stop]
    gaps = np.maximum(
        a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)
    ).clip(min=0)
    if gaps @ gaps > epsilon**2:
        return
    if len(left) < len(right):
        left, right = right, left
    if len(left) <= LEAF_ROWS:
        yield left, right
        return
    lower = left[: len(left) // 2]
    upper = left[len(left) // 2 :]
    child_pairs = (
        [(lower, lower), (lower, upper), (upper, upper)]
        if left == right
        else [(lower, right), (upper, right)]
    )
    for pair in child_pairs:
        yield from find_candidate_leaf_pairs(points, *pair, epsilon)
