"""Spoofing detection: a very large order immediately followed by a small trade by the same trader and symbol."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from tapewatch.functions.times import MINUTE, buckets_covering, time_bucket
from tapewatch.operators.cleaning import TRADE_ORDER
from tapewatch.operators.scoring import DEFAULT_THRESHOLDS
from tapewatch.plans.joins import join_summary
from tapewatch.plans.timeline import Nearest, Timeline

TRADER_SYMBOL_KEYS = ("trader_id", "stock_symbol")


@dataclass(frozen=True)
class SpoofPattern:
    """Inclusive thresholds that define a spoof sequence. `within` is in microseconds."""

    large_quantity: int = DEFAULT_THRESHOLDS.order_size
    small_quantity: int = 1_000
    within: int = MINUTE


DEFAULT_PATTERN = SpoofPattern()


def mark_spoofs(
    trades: DataFrame,
    pattern: SpoofPattern = DEFAULT_PATTERN,
    next_columns: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Add `next` (the trader's next trade in the symbol) and `is_spoof` (whether the pair matches `pattern`).

    Only the immediately following trade counts; any in between, even a resent duplicate, breaks the
    sequence. `next` holds that trade's ids, quantity and timestamp, plus any `next_columns`. If `like`
    is given, it is sampled to detect hot keys.
    """
    fields = ", ".join(
        ["record_id", "trade_id", "quantity", "trade_micros", *next_columns]
    )
    next_trade = Nearest(f"struct({fields})", "after")
    is_spoof = f"""(
        quantity >= {pattern.large_quantity}
        AND next.quantity <= {pattern.small_quantity}
        AND next.trade_micros - trade_micros <= {pattern.within}
    ) IS TRUE"""
    timeline = Timeline.of(trades, TRADER_SYMBOL_KEYS, TRADE_ORDER, like)
    return timeline.scan(next=next_trade).rows.withColumn("is_spoof", expr(is_spoof))


def to_spoof_sequences(marked_trades: DataFrame, *extra_exprs: str) -> DataFrame:
    """Project `mark_spoofs` output into columns for the large order and the trade that follows it."""
    return marked_trades.selectExpr(
        "record_id AS large_record_id",
        "next.record_id AS small_record_id",
        "trade_id AS large_trade_id",
        "next.trade_id AS small_trade_id",
        *TRADER_SYMBOL_KEYS,
        "quantity AS large_quantity",
        "next.quantity AS small_quantity",
        "next.trade_micros - trade_micros AS gap_micros",
        *extra_exprs,
    )


def detect_spoof_sequences(
    trades: DataFrame, pattern: SpoofPattern = DEFAULT_PATTERN
) -> DataFrame:
    """Return one row per large order whose next trade is small and falls within the time window.

    Large orders are rare, so only trades in the time buckets just after one are shuffled and sorted.
    """
    bucket_width = 2 * pattern.within + 1
    bucket = explode(
        buckets_covering(
            "trade_micros", f"trade_micros + {pattern.within}", bucket_width
        )
    ).alias("period")
    buckets = (
        trades.where(col("quantity") >= pattern.large_quantity)
        .select(*TRADER_SYMBOL_KEYS, bucket)
        .distinct()
    )
    bucketed_trades = trades.withColumn(
        "period", time_bucket("trade_micros", bucket_width)
    )
    candidates = join_summary(bucketed_trades, buckets, buckets.columns, "left_semi")
    return to_spoof_sequences(
        mark_spoofs(candidates, pattern, like=trades).where("is_spoof")
    )
