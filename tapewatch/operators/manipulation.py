"""Detect price manipulation and front running.

All functions take trades with a `trade_micros` column, and all durations are in microseconds. Sides other
than BUY and SELL count toward a symbol's prices and volume, but not toward net buying or selling.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, timestamp_micros, when

from tapewatch.functions.measures import change_pct, side_sign
from tapewatch.functions.times import (
    MINUTE,
    REGULAR_HOURS,
    TradingHours,
    is_weekend,
    time_of_day,
    utc_date,
)
from tapewatch.operators.cleaning import TRADE_ORDER
from tapewatch.operators.quality import TRADE_TERMS
from tapewatch.operators.scoring import DEFAULT_THRESHOLDS
from tapewatch.operators.spoofing import TRADER_SYMBOL_KEYS
from tapewatch.plans.timeline import Nearest, Sum, Timeline
from tapewatch.schema import BUY, SELL


def detect_marking_the_close(
    trades: DataFrame,
    trading_hours: TradingHours = REGULAR_HOURS,
    closing_period: int = 15 * MINUTE,
    min_move_pct: float = 2.0,
    min_volume_share: float = 0.5,
) -> DataFrame:
    """Return the days on which one trader's net volume drove a symbol's price move at the close.

    The move compares the VWAP of the closing period with the VWAP of the session before it. The
    reported trader is the largest net buyer if the price rose, or the largest net seller if it fell,
    with ties broken by lowest trader id. Trades outside the weekday session are ignored.
    """
    trade_time = time_of_day("trade_micros")
    is_closing = trade_time >= trading_hours.closes - closing_period
    # The trader only matters in the closing period, so earlier trades aggregate to one row per symbol and day.
    trader_totals = (
        trades.where(
            trade_time.between(trading_hours.opens, trading_hours.closes)
            & ~is_weekend("trade_micros")
        )
        .withColumn("trader_id", when(is_closing, col("trader_id")))
        .groupBy(
            "stock_symbol", utc_date("trade_micros").alias("trade_date"), "trader_id"
        )
        .agg(
            expr("sum(quantity) AS shares"),
            expr("sum(quantity * price) AS value"),
            F.sum(col("quantity") * side_sign()).alias("net"),
        )
    )
    pre_close_filter = "FILTER (WHERE trader_id IS NULL)"
    closing_filter = "FILTER (WHERE trader_id IS NOT NULL)"
    daily_stats = trader_totals.groupBy("stock_symbol", "trade_date").agg(
        expr(
            f"sum(value) {pre_close_filter} / sum(shares) {pre_close_filter} AS day_price"
        ),
        expr(
            f"sum(value) {closing_filter} / sum(shares) {closing_filter} AS closing_price"
        ),
        expr(f"sum(shares) {closing_filter} AS closing_volume"),
        expr(
            f"min(struct(-net AS against, trader_id, net)) {closing_filter} AS top_buyer"
        ),
        expr(
            f"min(struct(net AS against, trader_id, net)) {closing_filter} AS top_seller"
        ),
    )
    return (
        daily_stats.withColumn("move_pct", change_pct("closing_price", "day_price"))
        .withColumn("mover", expr("if(move_pct > 0, top_buyer, top_seller)"))
        .selectExpr(
            "stock_symbol",
            "trade_date",
            "day_price",
            "closing_price",
            "move_pct",
            "closing_volume",
            "mover.trader_id",
            "mover.net AS net_quantity",
            "-mover.against / closing_volume AS volume_share",
        )
        .where(
            (F.abs("move_pct") >= min_move_pct)
            & (col("volume_share") >= min_volume_share)
        )
    )


def detect_price_ramps(
    trades: DataFrame, min_trades: int = 4, max_gap: int = MINUTE
) -> DataFrame:
    """Return runs of consecutive trades in which a trader buys a symbol at rising prices or sells at falling prices.

    A run ends at any other trade by that trader in the symbol, or after a gap longer than `max_gap`.
    Trades that were resent unchanged are deduplicated.
    """
    deduped = trades.groupBy("trade_id", *TRADE_TERMS, "trade_micros").agg(
        F.min("record_id").alias("record_id")
    )
    continues_ramp = (
        (col("order_type") == col("previous.order_type"))
        & ((col("price") - col("previous.price")) * side_sign() > 0)
        & (col("trade_micros") - col("previous.trade_micros") <= max_gap)
    )
    ramp_steps = (
        Timeline.of(deduped, TRADER_SYMBOL_KEYS, TRADE_ORDER, like=trades)
        .scan(
            previous=Nearest(
                "struct(trade_micros, record_id, order_type, price, quantity)", "before"
            )
        )
        .transform(lambda df: df.withColumn("continues", continues_ramp))
        .scan(breaks=Sum("int(continues IS NOT TRUE)", "before"))
        .rows.where("continues")
    )
    ramps = ramp_steps.groupBy(*TRADER_SYMBOL_KEYS, "order_type", "breaks").agg(
        F.min("previous").alias("first"),
        F.max(struct(*TRADE_ORDER, "price")).alias("last"),
        (count("*") + 1).alias("trade_count"),
        F.sum("quantity").alias("later_shares"),
    )
    return ramps.where(col("trade_count") >= min_trades).select(
        col("first.record_id").alias("first_record_id"),
        *TRADER_SYMBOL_KEYS,
        "order_type",
        timestamp_micros("first.trade_micros").alias("started_at"),
        timestamp_micros("last.trade_micros").alias("ended_at"),
        "trade_count",
        expr("first.quantity + later_shares AS total_quantity"),
        change_pct("last.price", "first.price").alias("move_pct"),
    )


def detect_front_running(
    trades: DataFrame,
    large_quantity: int = DEFAULT_THRESHOLDS.order_size,
    max_lead: int = MINUTE,
    min_orders: int = 1,
) -> DataFrame:
    """Return the traders who traded just ahead of other traders' large orders on the same side, with counts.

    A smaller trade is *ahead* of every large order by another trader that follows it within `max_lead` in the
    same symbol and side. `ahead_count` and `orders_preceded` are the distinct counts of those trades and orders.
    Active traders are often ahead by chance, so `ahead_share` normalizes by trade count.

    Trades are not joined to orders. Each trade opens a time interval, and the number of orders in it is the
    difference between the running counts at its endpoints (all large orders minus the trader's own).
    """
    start_event, order_event, end_event = -1, 0, 1
    events = trades.where(col("order_type").isin(BUY, SELL)).selectExpr(
        *(*TRADER_SYMBOL_KEYS, "order_type", "record_id"),
        f"""inline(if(quantity >= {large_quantity},
            array(struct(trade_micros AS moment, {order_event} AS event)),
            array(struct(trade_micros AS moment, {start_event} AS event),
                  struct(trade_micros + {max_lead} AS moment, {end_event} AS event))))""",
    )
    # On timestamp ties, trades and orders sort by record_id and interval ends sort last.
    events = events.withColumn("closing", expr(f"int(event = {end_event})"))
    sort_keys = ["moment", "closing", "record_id"]
    orders_before = Sum(f"int(event = {order_event})", "before")
    market_counts = (
        Timeline.of(events, ["stock_symbol", "order_type"], sort_keys)
        .scan(orders=orders_before)
        .rows
    )
    trader_timeline = Timeline.of(
        market_counts, [*TRADER_SYMBOL_KEYS, "order_type"], sort_keys, like=events
    )
    running_counts = trader_timeline.scan(
        own_orders=orders_before, open_spans=Sum("-event", "before")
    ).rows
    signed_count = "event * (orders - own_orders)"
    # Use only the outermost endpoints of a trader's overlapping intervals to avoid double-counting orders.
    is_outermost = "open_spans = closing"
    return (
        running_counts.where(f"event <> {order_event}")
        .groupBy("trader_id", "record_id")
        .agg(
            expr(f"sum({signed_count}) AS in_reach"),
            expr(f"sum(if({is_outermost}, {signed_count}, 0)) AS newly_reached"),
        )
        .groupBy("trader_id")
        .agg(
            count("*").alias("trade_count"),
            expr("count_if(in_reach > 0) AS ahead_count"),
            F.sum("newly_reached").alias("orders_preceded"),
        )
        .where(col("orders_preceded") >= min_orders)
        .withColumn("ahead_share", expr("ahead_count / trade_count"))
    )
