"""Per-symbol market context for evaluating alerts. All functions take trades with a `trade_micros` column."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    max_by,
    min_by,
    timestamp_micros,
    upper,
    when,
)

from tapewatch.functions.measures import change_pct, notional
from tapewatch.functions.times import MINUTE, time_bucket, utc_date
from tapewatch.operators.cleaning import TRADE_ORDER
from tapewatch.operators.scoring import DEFAULT_THRESHOLDS
from tapewatch.plans.timeline import Nearest, Timeline


def price_bars(trades: DataFrame, bar_duration: int = 5 * MINUTE) -> DataFrame:
    """Aggregate trades into OHLCV bars per symbol, with each bar's VWAP."""
    bar_start = timestamp_micros(
        time_bucket("trade_micros", bar_duration) * bar_duration
    )
    # Pack the timestamp and record id into one number. A struct key would force a sort-based aggregation.
    sort_key = expr(f"CAST(trade_micros AS decimal(18)) * {2**64}BD + record_id")
    return trades.groupBy("stock_symbol", bar_start.alias("bar_start")).agg(
        min_by("price", sort_key).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        max_by("price", sort_key).alias("close_price"),
        count("*").alias("trade_count"),
        F.sum("quantity").alias("volume"),
        (F.sum(notional()) / F.sum("quantity")).alias("weighted_price"),
    )


def symbol_volume_spikes(
    trades: DataFrame,
    min_ratio: float = DEFAULT_THRESHOLDS.volume_ratio,
    lookback_days: int = 5,
    min_days: int = 3,
) -> DataFrame:
    """Return the days on which a symbol's volume reached `min_ratio` times its trailing average, with the top trader.

    Days without trades are skipped, not counted as zero. The window runs over one row per day.
    """
    daily_volumes = (
        trades.groupBy(
            "stock_symbol", utc_date("trade_micros").alias("trade_date"), "trader_id"
        )
        .agg(F.sum("quantity").alias("shares"))
        .groupBy("stock_symbol", "trade_date")
        .agg(
            F.sum("shares").alias("volume"),
            expr("min(struct(-shares, trader_id, shares)) AS top"),
        )
    )
    lookback_window = (
        Window.partitionBy("stock_symbol")
        .orderBy("trade_date")
        .rowsBetween(-lookback_days, -1)
    )
    baseline = when(
        count("*").over(lookback_window) >= min_days,
        avg("volume").over(lookback_window),
    )
    return (
        daily_volumes.withColumn("baseline_volume", baseline)
        .selectExpr(
            "stock_symbol",
            "trade_date",
            "volume",
            "baseline_volume",
            "volume / baseline_volume AS volume_ratio",
            "top.trader_id AS top_trader_id",
            "top.shares AS top_trader_volume",
        )
        .where(col("volume_ratio") >= min_ratio)
    )


def cross_exchange_price_gaps(
    trades: DataFrame, min_gap_pct: float = 5.0, max_age: int = 5 * MINUTE
) -> DataFrame:
    """Return trades whose price deviates from the symbol's latest trade on another exchange within `max_age`.

    Consecutive trades on one exchange are all compared with the trade immediately before that sequence.
    """
    exchange_trades = trades.where("exchange IS NOT NULL").withColumn(
        "exchange", upper("exchange")
    )
    with_reference = (
        Timeline.of(exchange_trades, ["stock_symbol"], TRADE_ORDER)
        .scan(
            previous=Nearest(
                "struct(record_id, exchange, price, trade_micros)", "before"
            )
        )
        .scan(
            before_run=Nearest(
                "if(previous.exchange <> exchange, previous, NULL)", "before"
            )
        )
        .rows.withColumn(
            "other", expr("if(previous.exchange <> exchange, previous, before_run)")
        )
    )
    return (
        with_reference.where(f"trade_micros - other.trade_micros <= {max_age}")
        .selectExpr(
            "record_id",
            "stock_symbol",
            "exchange",
            "price",
            "other.record_id AS other_record_id",
            "other.exchange AS other_exchange",
            "other.price AS other_price",
        )
        .withColumn("gap_pct", change_pct("price", "other_price"))
        .where(F.abs("gap_pct") >= min_gap_pct)
    )


def large_order_price_impact(
    trades: DataFrame,
    large_quantity: int = DEFAULT_THRESHOLDS.order_size,
    horizon: int = 15 * MINUTE,
) -> DataFrame:
    """Return the market price just before each large order and at the end of the `horizon` after it.

    Market prices come from the symbol's smaller trades. Each large order inserts two probe rows into
    their timeline, and each probe does an as-of lookup of the latest market price.
    """
    # On timestamp ties, the first probe sorts before the market trades and the second after them.
    probe_before, market_trade, probe_after = 0, 1, 2
    events_expr = f"""inline(if(quantity < {large_quantity},
        array(struct(trade_micros AS moment, {market_trade} AS role)),
        array(struct(trade_micros AS moment, {probe_before} AS role),
              struct(trade_micros + {horizon} AS moment, {probe_after} AS role))))"""
    order_fields = ["record_id", "trader_id", "stock_symbol", "order_type", "quantity"]
    events = trades.selectExpr(*order_fields, "price", "trade_micros", events_expr)
    last_quote = Nearest(
        f"if(role = {market_trade}, struct(moment, price), NULL)", "before"
    )
    with_quotes = (
        Timeline.of(events, ["stock_symbol"], ["moment", "role", "record_id"])
        .scan(quote=last_quote)
        .rows
    )
    in_range_before = (
        f"role = {probe_before} AND quote.moment >= trade_micros - {horizon}"
    )
    in_range_after = f"role = {probe_after} AND quote.moment > trade_micros"
    return (
        with_quotes.where(f"role <> {market_trade}")
        .groupBy(*order_fields)
        .agg(
            expr(f"max(if({in_range_before}, quote.price, NULL)) AS price_before"),
            expr(f"max(if({in_range_after}, quote.price, NULL)) AS price_after"),
        )
        .withColumn("move_pct", change_pct("price_after", "price_before"))
    )
