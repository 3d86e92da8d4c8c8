"""Gap-based sessionization."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tapewatch.functions.times import time_bucket


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge each key's intervals that are at most `max_gap` microseconds apart.

    An interval runs from `first_micros` to `last_micros` and may be a single trade or an existing
    session. `measures` maps each column to keep to a function that supports partial aggregation,
    such as sum or max.

    Intervals that start in the same time bucket of width `max_gap` always share a session, so they
    are merged before the shuffle. The window then processes at most one row per key and bucket, so
    its size depends on the time range rather than the key's row count.
    """
    aggregates = {"first_micros": F.min, "last_micros": F.max, **measures}
    agg_exprs = [aggregate(name).alias(name) for name, aggregate in aggregates.items()]
    buckets = intervals.groupBy(
        *keys, time_bucket("first_micros", max_gap).alias("period")
    ).agg(*agg_exprs)

    window = Window.partitionBy(*keys).orderBy("period")
    previous_end = F.max("last_micros").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "follows_break", col("first_micros") - previous_end > max_gap
        )
        .withColumn("session", count_if("follows_break").over(window))
        .groupBy(*keys, "session")
        .agg(*agg_exprs)
        .drop("session")
    )
