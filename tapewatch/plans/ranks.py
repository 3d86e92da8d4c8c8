"""Exact order statistics and top-k lists for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tapewatch.plans.joins import join_summary
from tapewatch.plans.timeline import Sum, Timeline
from tapewatch.sources.scratch import materialize


def with_ranks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Add `ranked_below` (cumulative weight of the group's preceding rows) and `group_size` (its total weight).

    Unlike Spark's exact percentile, this does not hold all of a group's distinct values in one task.
    """
    timeline = Timeline.of(df, keys, order)
    return timeline.scan(
        ranked_below=Sum(weight, "before"), group_size=Sum(weight, "all")
    ).rows


def value_at_rank(value: str, rank: str) -> Column:
    """Return an aggregate over ranked rows for the value at `rank`, a 1-based SQL expression."""
    return expr(f"max(if(ranked_below < {rank}, {value}, NULL))")


def median(value: str) -> Column:
    """Return a median aggregate over ranked rows, averaging the two middle values in even-sized groups."""
    return (
        value_at_rank(value, "(group_size + 1) div 2")
        + value_at_rank(value, "group_size div 2 + 1")
    ) / 2


def compute_bucketed_percentiles(
    df: DataFrame,
    histogram: DataFrame,
    keys: Sequence[str],
    bucket: str,
    value: str,
    percents: Mapping[str, int],
) -> DataFrame:
    """Compute exact nearest-rank percentiles of `value` per group, with one column per entry in `percents`.

    `bucket` is a binned form of `value`, and `histogram` holds the row `count` per group and
    bucket. The histogram identifies the bucket containing each percentile, so only the distinct
    values in those buckets are shuffled and sorted.
    """
    ranks = {
        name: f"(group_size * {percent} + 99) div 100"
        for name, percent in percents.items()
    }
    contains_percentile = " OR ".join(
        f"{rank} - ranked_below BETWEEN 1 AND count" for rank in ranks.values()
    )
    target_buckets = with_ranks(histogram, keys, [bucket], weight="count").where(
        contains_percentile
    )
    target_buckets = materialize(
        target_buckets.select(*keys, bucket, "ranked_below", "group_size")
    )
    value_counts = (
        join_summary(df, target_buckets, [*keys, bucket], "inner")
        .groupBy(*target_buckets.columns, value)
        .count()
    )
    offset_in_bucket = F.sum("count").over(
        Window.partitionBy(*keys, bucket).orderBy(value)
    ) - col("count")
    ranked = value_counts.withColumn(
        "ranked_below", col("ranked_below") + offset_in_bucket
    )
    return ranked.groupBy(*keys).agg(
        *[value_at_rank(value, rank).alias(name) for name, rank in ranks.items()]
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies a row number limit before the shuffle, for `n` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``. Each task therefore emits only its local top
    `n` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(f"{rank_col} <= {n}")
