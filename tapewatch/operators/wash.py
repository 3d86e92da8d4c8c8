"""Wash trade detection: a trader buys and sells the same lot at the same price within a short window.

All functions expect trades with `trade_micros`. `within` is an inclusive limit in microseconds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col, explode, expr, lag, lead, lit

from tapewatch.functions.measures import side_sign
from tapewatch.functions.times import MINUTE, buckets_covering, time_bucket, utc_date
from tapewatch.operators.cleaning import TRADE_ORDER
from tapewatch.plans.joins import join_many_to_many
from tapewatch.plans.recurrences import with_bounded_counter
from tapewatch.plans.timeline import Nearest, Sum, Timeline
from tapewatch.schema import BUY, SELL
from tapewatch.sources.scratch import materialize

WASH_WINDOW = MINUTE

# Columns that must match between the two legs of a wash pair.
WASH_JOIN_KEYS = ("trader_id", "stock_symbol", "quantity", "price")

_LEG_FIELDS = ("record_id", "batch_id", "trade_id", "trade_micros")

WASH_PAIR_COLUMNS = (
    "buy_record_id",
    "sell_record_id",
    "buy_trade_id",
    "sell_trade_id",
    *WASH_JOIN_KEYS,
    "gap_micros",
)


def join_wash_legs(
    buy_source: DataFrame, sell_source: DataFrame, within: int = WASH_WINDOW
) -> DataFrame:
    """Return all wash pairs of a BUY in `buy_source` and a SELL in `sell_source`, with both legs' fields.

    The join key includes a time bucket, so a lot repeated all day is compared only with trades close
    in time. Cost scales with the number of pairs rather than quadratically with the lot's trades.
    """
    buckets = buckets_covering(
        f"buy_trade_micros - {within}", f"buy_trade_micros + {within}", 2 * within
    )
    buys = _select_legs(buy_source, BUY).withColumn("period", explode(buckets))
    sells = _select_legs(sell_source, SELL).withColumn(
        "period", time_bucket("sell_trade_micros", 2 * within)
    )
    return _with_gap(join_many_to_many(buys, sells, [*WASH_JOIN_KEYS, "period"])).where(
        f"abs(gap_micros) <= {within}"
    )


def find_wash_pairs(trades: DataFrame, within: int = WASH_WINDOW) -> DataFrame:
    """Return all record pairs that form a wash trade. A record may appear in multiple pairs."""
    return join_wash_legs(trades, trades, within).select(*WASH_PAIR_COLUMNS)


def match_wash_pairs_one_to_one(
    trades: DataFrame, within: int = WASH_WINDOW
) -> DataFrame:
    """Return disjoint wash pairs, greedily matching each trade to the earliest unmatched opposite leg.

    A lot's sells are numbered in time order. For each buy, two running counts bound the sells in its
    window: `expired` counts those too old and `opened` those not too new. If earlier buys matched or
    skipped `used` sells, this buy matches number ``max(used, expired) + 1``, provided it has opened.
    `used` is therefore a bounded counter, so even one unbroken run of trades is matched in parallel.
    Most buys share no candidate sell with another buy, and match the oldest without the counter.
    """
    # Tie-break order for equal timestamps: sell windows open, then buys, then sell windows expire.
    open_event, buy_event, expire_event = 0, 1, 2
    events_sql = f"""inline(CASE order_type
        WHEN '{BUY}' THEN array(struct(trade_micros AS moment, {buy_event} AS event))
        WHEN '{SELL}' THEN array(
            struct(trade_micros - {within} AS moment, {open_event} AS event),
            struct(trade_micros + {within} AS moment, {expire_event} AS event))
        END)"""
    events = trades.selectExpr(*WASH_JOIN_KEYS, "order_type", *_LEG_FIELDS, events_sql)
    running_counts = Timeline.of(
        events, WASH_JOIN_KEYS, ["moment", "event", "record_id"]
    ).scan(
        opened=Sum(f"int(event = {open_event})", "before"),
        expired=Sum(f"int(event = {expire_event})", "before"),
        latest_buy=Nearest(f"if(event = {buy_event}, moment, NULL)", "before"),
    )
    buy_has_candidate = f"event = {buy_event} AND opened > expired"
    sell_has_candidate = (
        f"event = {expire_event} AND latest_buy >= trade_micros - {within}"
    )
    legs = materialize(
        running_counts.rows.where(
            f"({buy_has_candidate}) OR ({sell_has_candidate})"
        ).selectExpr(
            *WASH_JOIN_KEYS,
            "order_type",
            *_LEG_FIELDS,
            "opened",
            "expired + 1 AS oldest_open",
        )
    )

    def flag_overlaps(window: WindowSpec) -> dict[str, Column]:
        overlaps_previous = lag("opened").over(window) >= col("oldest_open")
        overlaps_next = lead("oldest_open").over(window) <= col("opened")
        return {"has_rival": (overlaps_previous | overlaps_next).eqNullSafe(True)}

    all_buys = Timeline.of(
        legs.where(f"order_type = '{BUY}'"), WASH_JOIN_KEYS, TRADE_ORDER
    ).neighbours(flag_overlaps, 1, 1)
    overlapping_buys = all_buys.transform(lambda df: df.where("has_rival"))
    resolved_buys = with_bounded_counter(
        overlapping_buys, "oldest_open", "opened", "used"
    ).where("used < opened")
    matched_buys = resolved_buys.unionByName(
        all_buys.rows.where("NOT has_rival").withColumn("used", lit(0))
    )
    buy_legs = _select_legs(
        matched_buys, BUY, "greatest(used + 1, oldest_open) AS sell_number"
    )
    sell_legs = _select_legs(legs, SELL, "oldest_open AS sell_number")
    return _with_gap(buy_legs.join(sell_legs, [*WASH_JOIN_KEYS, "sell_number"])).select(
        *WASH_PAIR_COLUMNS
    )


def with_opposite_gap(
    trades: DataFrame,
    keys: Sequence[str],
    output_col: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the gap in microseconds to the nearest opposite-side trade with the same key, or null if none.

    The side is part of the sort key, so legs that share a timestamp and record_id, as injected ones do,
    still match each other. See `Timeline.of` for `like`.
    """
    nearest = {
        f"_{side}_{direction}": Nearest(
            f"if(order_type = '{side}', trade_micros, NULL)", direction
        )
        for side in (BUY, SELL)
        for direction in ("before", "after")
    }
    cases = " ".join(
        f"WHEN '{side}' THEN least(trade_micros - _{opposite}_before, _{opposite}_after - trade_micros)"
        for side, opposite in ((BUY, SELL), (SELL, BUY))
    )
    with_side, sample_source = (
        df.withColumn("_side", side_sign())
        for df in (trades, trades if like is None else like)
    )
    timeline = Timeline.of(
        with_side, keys, ["trade_micros", "_side", "record_id"], like=sample_source
    )
    gaps = timeline.scan(**nearest).rows.withColumn(
        output_col, expr(f"CASE order_type {cases} END")
    )
    return gaps.drop("_side", *nearest)


def mark_wash_legs(trades: DataFrame, within: int = WASH_WINDOW) -> DataFrame:
    """Add `is_wash_leg`, which flags trades in any wash pair, without enumerating the pairs."""
    gaps = with_opposite_gap(trades, WASH_JOIN_KEYS, "_gap")
    return gaps.withColumn("is_wash_leg", expr(f"(_gap <= {within}) IS TRUE")).drop(
        "_gap"
    )


def wash_volume_share(trades: DataFrame, within: int = WASH_WINDOW) -> DataFrame:
    """Compute the share of each symbol's daily volume that comes from wash trades."""
    return (
        mark_wash_legs(trades, within)
        .groupBy("stock_symbol", utc_date("trade_micros").alias("trade_date"))
        .agg(
            expr("sum(quantity) AS volume"),
            expr("count_if(is_wash_leg) AS wash_legs"),
            expr("sum(if(is_wash_leg, quantity, 0)) AS wash_volume"),
            expr("count(DISTINCT if(is_wash_leg, trader_id, NULL)) AS wash_traders"),
        )
        .withColumn("wash_share", expr("wash_volume / volume"))
    )


def _select_legs(trades: DataFrame, side: str, *extra_exprs: str) -> DataFrame:
    prefixed = [f"{field} AS {side.lower()}_{field}" for field in _LEG_FIELDS]
    return trades.where(f"order_type = '{side}'").selectExpr(
        *WASH_JOIN_KEYS, *prefixed, *extra_exprs
    )


def _with_gap(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("gap_micros", expr("sell_trade_micros - buy_trade_micros"))
