"""Alternative scoring baselines, each addressing a limitation of the batch mean."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, expr, lit, max_by, pmod, try_divide

from tapewatch.functions.measures import change_pct
from tapewatch.functions.times import HOUR, time_bucket, utc_date
from tapewatch.operators.cleaning import TRADE_ORDER
from tapewatch.operators.scoring import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    apply_rules,
    score_trades,
    with_deviations,
)
from tapewatch.plans.joins import join_summary
from tapewatch.plans.ranks import median, with_ranks
from tapewatch.plans.recurrences import fold_in_order
from tapewatch.plans.timeline import Sum, Timeline
from tapewatch.sources.scratch import materialize

# The median absolute deviation of a normal distribution, in standard deviations.
_MAD_SCALE_FACTOR = 0.6745


def score_by_trade_day(
    timed_trades: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Score trades against baselines for their UTC trade date, making scores independent of arrival time."""
    return score_trades(
        timed_trades.withColumn("trade_date", utc_date("trade_micros")),
        thresholds,
        ["trade_date"],
    )


def score_against_history(
    incoming: DataFrame, stored: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Score trades against historical baselines, so spikes are detected even in very small batches.

    The quantity baseline is the trader's mean over all history. Because prices drift, the price baseline
    is the symbol's mean in the latest run that stored it. A rule is skipped if it has no history.
    """
    trader_stats = stored.groupBy("trader_id").agg(
        avg("quantity").alias("avg_trader_quantity")
    )
    symbol_stats = (
        stored.groupBy("stock_symbol", "ingestion_timestamp")
        .agg(avg("price").alias("run_price"))
        .groupBy("stock_symbol")
        .agg(max_by("run_price", "ingestion_timestamp").alias("avg_stock_price"))
    )
    joined = join_summary(
        join_summary(incoming, trader_stats, ["trader_id"]),
        symbol_stats,
        ["stock_symbol"],
        like=incoming,
    )
    return apply_rules(with_deviations(joined), thresholds).withColumnsRenamed(
        {"avg_trader_quantity": "usual_quantity", "avg_stock_price": "usual_price"}
    )


def trailing_volume_spikes(
    timed_trades: DataFrame,
    min_ratio: float = DEFAULT_THRESHOLDS.volume_ratio,
    lookback: int = 20,
    min_trades: int = 5,
) -> DataFrame:
    """Return trades with at least `min_ratio` times the mean quantity of the trader's previous `lookback` trades."""

    def trailing_stats(trader_window: WindowSpec) -> dict[str, Column]:
        trailing_window = trader_window.rowsBetween(-lookback, -1)
        return {
            "baseline_trades": F.count("*").over(trailing_window).cast("int"),
            "baseline_quantity": avg("quantity").over(trailing_window),
        }

    timeline = Timeline.of(timed_trades, ["trader_id"], TRADE_ORDER).neighbours(
        trailing_stats, before=lookback
    )
    return (
        timeline.rows.select(
            "record_id",
            "trader_id",
            "trade_timestamp",
            "quantity",
            "baseline_trades",
            "baseline_quantity",
        )
        .withColumn("volume_spike_ratio", expr("quantity / baseline_quantity"))
        .where(
            (col("baseline_trades") >= min_trades)
            & (col("volume_spike_ratio") >= min_ratio)
        )
    )


def trailing_price_deviations(
    timed_trades: DataFrame,
    threshold_pct: float = DEFAULT_THRESHOLDS.price_deviation_pct,
    lookback: int = HOUR,
) -> DataFrame:
    """Return trades whose price deviates from the symbol's trailing VWAP by at least `threshold_pct`.

    Spark recomputes a sliding window frame for every row, which is quadratic for a heavily traded symbol.
    Instead, time is bucketed into periods of length `lookback`, and each baseline combines two running
    sums: a prefix of the trade's period and a suffix of the previous one. Nothing is subtracted, so a
    very large trade cannot cause precision loss in later baselines.
    """
    # Query rows sort before all other rows at the same offset. The baseline therefore excludes
    # trades with the same timestamp and includes those exactly one lookback earlier.
    query_role, current_role, previous_role = 0, 1, 2
    events = timed_trades.select(
        "record_id",
        "stock_symbol",
        "trade_timestamp",
        "quantity",
        "price",
        pmod("trade_micros", lit(lookback)).alias("offset"),
        time_bucket("trade_micros", lookback).alias("period"),
        explode(lit([query_role, current_role, previous_role])).alias("role"),
    ).withColumn("period", expr(f"period + int(role = {previous_role})"))

    measures = {"trades": "1", "shares": "quantity", "value": "quantity * price"}
    running_sums = {
        f"{name}_{frame}": Sum(f"if(role = {role}, {expression}, 0)", frame)
        for name, expression in measures.items()
        for role, frame in ((current_role, "before"), (previous_role, "after"))
    }
    timeline = Timeline.of(
        events, ["stock_symbol", "period"], ["offset", "role", "record_id"]
    ).scan(**running_sums)
    return (
        timeline.rows.where(f"role = {query_role}")
        .selectExpr(
            "record_id",
            "stock_symbol",
            "trade_timestamp",
            "price",
            "trades_before + trades_after AS baseline_trades",
            "try_divide(value_before + value_after, shares_before + shares_after) AS baseline_price",
        )
        .withColumn("price_deviation_pct", F.abs(change_pct("price", "baseline_price")))
        .where(col("price_deviation_pct") >= threshold_pct)
    )


def robust_price_outliers(
    trades: DataFrame, z_threshold: float = 3.5, min_trades: int = 5
) -> DataFrame:
    """Return price outliers per batch and symbol by modified z-score, which is robust to a mistyped price.

    The score is the distance from the median, scaled by the median absolute deviation (MAD). Both
    medians are exact and are computed from counts per distinct price rather than individual trades.
    """
    group_keys = ["batch_id", "stock_symbol"]
    price_counts = materialize(trades.groupBy(*group_keys, "price").count())
    medians = (
        with_ranks(price_counts, group_keys, ["price"], weight="count")
        .where(f"group_size >= {min_trades}")
        .groupBy(*group_keys)
        .agg(median("price").alias("median_price"))
    )
    joined = join_summary(price_counts, materialize(medians), group_keys, "inner")
    mad_stats = (
        with_ranks(
            joined.withColumn("gap", expr("abs(price - median_price)")),
            group_keys,
            ["gap", "price"],
            "count",
        )
        .groupBy(*group_keys, "median_price")
        .agg(median("gap").alias("median_gap"))
    )
    robust_z = try_divide(
        _MAD_SCALE_FACTOR * expr("price - median_price"), "median_gap"
    )
    return (
        join_summary(trades, mad_stats, group_keys, "inner")
        .select(
            "record_id",
            *group_keys,
            "price",
            "median_price",
            "median_gap",
            robust_z.alias("robust_z"),
        )
        .where(F.abs("robust_z") >= z_threshold)
    )


def unmasked_volume_spikes(
    trades: DataFrame, min_ratio: float = DEFAULT_THRESHOLDS.volume_ratio
) -> DataFrame:
    """Find volume spikes, including those masked by larger ones, by iteratively excluding spikes from the mean.

    Spikes are removed largest first, so each iteration's baseline is a cumulative mean over sorted
    quantities, and a running sum computes them all. Only a quantity that is a spike against its own
    cumulative mean can be flagged. One descending fold over these few candidates reproduces every iteration.
    A trader with a single candidate skips the fold: it is flagged in the first iteration if it is the largest.
    """
    group_keys = ["batch_id", "trader_id"]

    def update_state(
        state: tuple | None,
        quantity: int,
        running_mean: float,
        larger_count: int,
        count: int,
    ) -> tuple:
        """Flag the next candidate, stopping permanently once any larger trade is left unflagged."""
        iteration, baseline, flagged_count = state or (0, float("inf"), 0)
        if flagged_count != larger_count:
            return (None, None, None)
        if quantity / baseline < min_ratio:
            iteration, baseline = iteration + 1, running_mean
        return (iteration, baseline, flagged_count + count)

    quantity_counts = trades.groupBy(*group_keys, "quantity").count()
    running_totals = Timeline.of(
        quantity_counts, group_keys, ["quantity"], like=trades
    ).scan(
        smaller=Sum("count", "before"),
        smaller_shares=Sum("count * quantity", "before"),
        group_size=Sum("count", "all"),
    )
    candidates = running_totals.rows.selectExpr(
        *group_keys,
        "quantity",
        "(smaller_shares + count * quantity) / (smaller + count) AS mean_up_to",
        "group_size - smaller - count AS larger",
        "count",
    ).where(expr("quantity / mean_up_to") >= min_ratio)
    candidates = materialize(
        candidates.withColumn(
            "is_alone", F.count("*").over(Window.partitionBy(*group_keys)) == 1
        )
    )
    single_spikes = candidates.where("is_alone AND larger = 0").selectExpr(
        *group_keys,
        "quantity",
        "1 AS found_in_round",
        "mean_up_to AS baseline_quantity",
    )
    fold_results = fold_in_order(
        candidates.where("NOT is_alone"),
        keys=group_keys,
        order=["larger"],
        inputs=["quantity", "mean_up_to", "larger", "count"],
        state_schema="found_in_round int, baseline_quantity double, marked bigint",
        step=update_state,
    )
    spikes = single_spikes.union(
        fold_results.where("marked IS NOT NULL").select(*single_spikes.columns)
    )
    return join_summary(trades, spikes, [*group_keys, "quantity"], "inner").select(
        "record_id", *group_keys, "quantity", "found_in_round", "baseline_quantity"
    )
