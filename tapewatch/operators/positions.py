"""Compute trader positions and realized profit. Sides other than BUY and SELL are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least

from tapewatch.functions.times import utc_date
from tapewatch.operators.cleaning import TRADE_ORDER
from tapewatch.operators.spoofing import TRADER_SYMBOL_KEYS
from tapewatch.plans.timeline import Sum, Timeline
from tapewatch.schema import BUY, SELL


def net_positions(trades: DataFrame) -> DataFrame:
    """Return the shares bought, shares sold and closing position per trader, symbol and day.

    The running position is summed over daily aggregates rather than individual trades.
    """
    cumulative_window = Window.partitionBy(*TRADER_SYMBOL_KEYS).orderBy("trade_date")
    return (
        _with_shares_by_side(trades)
        .groupBy(*TRADER_SYMBOL_KEYS, utc_date("trade_micros").alias("trade_date"))
        .agg(
            F.sum("bought").alias("bought"),
            F.sum("sold").alias("sold"),
            expr("round(sum((bought - sold) * price), 2) AS net_value"),
        )
        .withColumn(
            "closing_position", F.sum(expr("bought - sold")).over(cumulative_window)
        )
    )


def round_trip_profit(trades: DataFrame) -> DataFrame:
    """Return the realized profit per trader and symbol using FIFO matching.

    The totals do not depend on which buy matches which sell, so lots are not paired. Each trade
    contributes the portion that falls within the first `matched_quantity` shares of its side.
    """
    running_totals = Timeline.of(
        _with_shares_by_side(trades), TRADER_SYMBOL_KEYS, TRADE_ORDER
    ).scan(
        bought_before=Sum("bought", "before"),
        sold_before=Sum("sold", "before"),
        all_bought=Sum("bought", "all"),
        all_sold=Sum("sold", "all"),
    )
    return (
        running_totals.rows.withColumn("matched", least("all_bought", "all_sold"))
        .where("matched > 0")
        .groupBy(*TRADER_SYMBOL_KEYS)
        .agg(
            expr("max(matched) AS matched_quantity"),
            expr(
                "sum(price * least(bought, greatest(matched - bought_before, 0))) AS paid"
            ),
            expr(
                "sum(price * least(sold, greatest(matched - sold_before, 0))) AS received"
            ),
            expr("sum(bought - sold) AS open_position"),
        )
        .selectExpr(
            *TRADER_SYMBOL_KEYS,
            "matched_quantity",
            "round(paid, 2) AS cost",
            "round(received, 2) AS proceeds",
            "round(received - paid, 2) AS profit",
            "open_position",
        )
    )


def _with_shares_by_side(trades: DataFrame) -> DataFrame:
    return trades.where(col("order_type").isin(BUY, SELL)).selectExpr(
        "*",
        f"if(order_type = '{BUY}', quantity, 0) AS bought",
        f"if(order_type = '{SELL}', quantity, 0) AS sold",
    )
