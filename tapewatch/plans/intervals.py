"""Find the maximum value among the intervals covering each point, without a range join."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, struct

# Chunk size: the number of consecutive positions of a key that a task processes at a time.
STRETCH = 2**16


def find_max_covering_interval(
    intervals: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return the `fields` of the maximum covering interval for each key and covered `position`.

    Intervals are half-open, [`first`, `end`), and must be non-empty. They are compared lexicographically
    by `fields`. Positions should be ranks, so that few intervals start or end at each one.

    Intervals are split at chunk boundaries, and those spanning a whole chunk are reduced to their maximum
    before the shuffle. Each chunk uses a reverse sparse table: two ranges of power-of-two length cover
    each interval exactly, and every range propagates its maximum to its two halves.
    """
    start = f"stretch * {STRETCH}"
    segments = (
        intervals.withColumn(
            "stretch",
            explode(expr(f"sequence(first div {STRETCH}, (end - 1) div {STRETCH})")),
        )
        .withColumns(
            {
                "first": expr(f"greatest(first, {start})"),
                "end": expr(f"least(end, {start} + {STRETCH})"),
            }
        )
        .groupBy(*keys, "stretch", "first", "end")
        .agg(F.max(struct(*fields)).alias("greatest"))
        .select(*keys, "stretch", "first", "end", "greatest.*")
    )

    def compute_chunk_maxima(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by([(field, "ascending") for field in fields])
        offset = chunk["first"].to_numpy().min()
        first, end = (chunk[name].to_numpy() - offset for name in ("first", "end"))
        levels = np.log2(end - first).astype(int)
        max_indices = np.full(end.max(), -1)
        for level in range(levels.max(), -1, -1):
            max_indices[2**level :] = np.maximum(
                max_indices[2**level :], max_indices[: -(2**level)]
            )
            level_indices = np.flatnonzero(levels == level)
            np.maximum.at(max_indices, first[level_indices], level_indices)
            np.maximum.at(max_indices, end[level_indices] - 2**level, level_indices)
        covered = np.flatnonzero(max_indices >= 0)
        return (
            chunk.select([*keys, *fields])
            .take(max_indices[covered])
            .append_column("position", [covered + offset])
        )

    schema = segments.select(*keys, *fields, col("first").alias("position")).schema
    return segments.groupBy(*keys, "stretch").applyInArrow(compute_chunk_maxima, schema)
