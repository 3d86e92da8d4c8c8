"""Detect market abuse across multiple accounts using matched trades.

A *match* is a BUY and a SELL of the same lot (symbol, quantity and price) by different traders, at
most `within` microseconds apart. All functions take trades from `filter_timed_trades`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    timestamp_micros,
)

from tapewatch.functions.times import HOUR, MINUTE, buckets_covering, time_bucket
from tapewatch.plans.graphs import (
    propagate_values,
    symmetrize_edges,
    connected_components,
    find_directed_triangles,
)
from tapewatch.plans.joins import join_summary, join_high_fanout, join_on_hash
from tapewatch.plans.timeline import Nearest, Sum, Timeline
from tapewatch.schema import BUY, SELL
from tapewatch.sources.scratch import materialize

MATCH_WINDOW = MINUTE
LOT_KEYS = ("stock_symbol", "quantity", "price")

_BURST_PAIR_KEYS = (*LOT_KEYS, "seller", "sell_period", "buyer", "buy_period")


def find_matched_trader_pairs(
    timed_trades: DataFrame, min_matches: int = 3, within: int = MATCH_WINDOW
) -> DataFrame:
    """Return trader pairs with at least `min_matches` matches.

    Matches are counted without being enumerated. Trades are first aggregated into bursts by trader,
    lot and time bucket. If two bursts are fully within the match window, their match count is the
    product of their sizes. Only partial overlaps need a running count over individual trades.
    """
    sells = _bursts(timed_trades, SELL, within).withColumn(
        "reached_period", col("sell_period")
    )
    burst_pairs = _join_buyers(sells, timed_trades, within)
    all_within_window = expr(
        f"greatest(buy_last - sell_first, sell_last - buy_first) <= {within}"
    )
    full_overlaps = burst_pairs.where(all_within_window).selectExpr(
        "seller",
        "buyer",
        *LOT_KEYS,
        "sell_count * buy_count AS matches",
        "sell_first",
        "sell_last",
    )
    partial_overlaps = _count_matches_by_sweep(
        materialize(burst_pairs.where(~all_within_window)), timed_trades, within
    )
    return (
        full_overlaps.unionByName(partial_overlaps)
        .groupBy(
            least("seller", "buyer").alias("trader_a"),
            greatest("seller", "buyer").alias("trader_b"),
        )
        .agg(
            F.sum("matches").alias("match_count"),
            count_distinct("stock_symbol").alias("symbol_count"),
            F.sum(expr("matches * quantity")).alias("matched_quantity"),
            timestamp_micros(F.min("sell_first")).alias("first_match_at"),
            timestamp_micros(F.max("sell_last")).alias("last_match_at"),
        )
        .where(col("match_count") >= min_matches)
    )


def find_circular_trades(
    timed_trades: DataFrame, max_duration: int = 2 * HOUR, within: int = MATCH_WINDOW
) -> DataFrame:
    """Find lots that pass through three traders and return to the first within `max_duration`.

    Cycles are first found in the trader graph, ignoring time, and then checked chronologically. Given
    a first transfer, the earliest second and the earliest third after that complete the cycle soonest.
    """
    partition_keys = ["stock_symbol", "quantity", "period"]
    # A cycle spans at most two consecutive periods, so replicate each transfer into the previous period.
    transfers = (
        materialize(
            _build_transfer_edges(_filter_cycle_candidates(timed_trades), within)
        )
        .withColumn("own_period", time_bucket("sold_at", max_duration))
        .withColumn("period", explode(expr("array(own_period - 1, own_period)")))
    )
    triangles = find_directed_triangles(
        transfers.select(*partition_keys, "source", "target").distinct(), partition_keys
    )
    cycle_edges = triangles.selectExpr(
        *partition_keys,
        "stack(3, x, y, z, y, z, x, z, x, y) AS (trader_a, trader_b, trader_c)",
    ).selectExpr(
        "*",
        "stack(3, 2, trader_a, trader_b, 1, trader_b, trader_c, 0, trader_c, trader_a) AS (to_go, source, target)",
    )
    legs = materialize(
        cycle_edges.join(transfers, [*partition_keys, "source", "target"])
    )

    # On timestamp ties, later legs sort first, so each leg only links to a strictly later transfer.
    timeline = (
        Timeline.of(
            legs,
            [*partition_keys, "trader_a", "trader_b", "trader_c"],
            ["sold_at", "to_go"],
        )
        .scan(next_return=Nearest("if(to_go = 0, sold_at, NULL)", "after"))
        .scan(closed=Nearest("if(to_go = 1, next_return, NULL)", "after"))
    )
    return timeline.rows.where(
        f"to_go = 2 AND period = own_period AND closed - sold_at <= {max_duration}"
    ).select(
        "stock_symbol",
        "quantity",
        "trader_a",
        "trader_b",
        "trader_c",
        timestamp_micros("sold_at").alias("started_at"),
        timestamp_micros("closed").alias("closed_at"),
    )


def trader_rings(
    timed_trades: DataFrame, min_matches: int = 3, within: int = MATCH_WINDOW
) -> DataFrame:
    """Find trader rings: connected components of accounts linked by repeated matches.

    The ring ID is the smallest trader_id in the component.
    """
    pairs = find_matched_trader_pairs(timed_trades, min_matches, within)
    edges = materialize(symmetrize_edges(pairs, "trader_a", "trader_b"))
    degrees = edges.groupBy("node").agg(count("*").alias("partner_count"))
    members = materialize(connected_components(edges).join(degrees, "node"))
    ring_sizes = members.groupBy("component").agg(count("*").alias("ring_size"))
    return join_summary(members, ring_sizes, ["component"]).selectExpr(
        "node AS trader_id", "component AS ring_id", "ring_size", "partner_count"
    )


def propagate_risk(
    timed_trades: DataFrame,
    damping_factor: float = 0.5,
    tolerance: float = 1e-3,
    within: int = MATCH_WINDOW,
) -> DataFrame:
    """Propagate labelled risk through the match graph, so risky counterparties raise a trader's score.

    `own_rate` is the fraction of a trader's trades labelled suspicious, smoothed towards a 10% prior.
    `network_risk` blends it with the counterparties' `network_risk`, weighted by match count, and is
    solved jointly for all traders to a relative error of `tolerance`.
    """
    own_rate = expr("(count_if(is_suspicious) + 1) / (count(*) + 10) AS own")
    traders = materialize(
        timed_trades.groupBy(col("trader_id").alias("node")).agg(own_rate)
    )
    pairs = find_matched_trader_pairs(timed_trades, min_matches=1, within=within)
    edges = symmetrize_edges(pairs, "trader_a", "trader_b", "match_count AS weight")
    edges = materialize(join_summary(edges, traders, ["node"]))
    return (
        traders.join(edges.groupBy("node").count(), "node", "left")
        .join(propagate_values(edges, damping_factor, tolerance), "node", "left")
        .selectExpr(
            "node AS trader_id",
            "own AS own_rate",
            "coalesce(count, 0) AS partner_count",
            "coalesce(value, own) AS network_risk",
        )
    )


def _bursts(timed_trades: DataFrame, side: str, within: int) -> DataFrame:
    """Aggregate one side's trades by lot, trader and period into a count and first and last timestamps."""
    prefix = side.lower()
    period = time_bucket("trade_micros", 2 * within).alias(f"{prefix}_period")
    return (
        timed_trades.where(col("order_type") == side)
        .groupBy(*LOT_KEYS, col("trader_id").alias(f"{prefix}er"), period)
        .agg(
            count("*").alias(f"{prefix}_count"),
            F.min("trade_micros").alias(f"{prefix}_first"),
            F.max("trade_micros").alias(f"{prefix}_last"),
        )
    )


def _join_buyers(sells: DataFrame, timed_trades: DataFrame, within: int) -> DataFrame:
    """Join sells to other traders' buy bursts that contain at least one matching trade."""
    window_start = f"buy_first - {within}"
    window_end = f"buy_last + {within}"
    covered_period = explode(buckets_covering(window_start, window_end, 2 * within))
    buys = _bursts(timed_trades, BUY, within).withColumn(
        "reached_period", covered_period
    )
    return join_high_fanout(sells, buys, [*LOT_KEYS, "reached_period"]).where(
        f"seller <> buyer AND sell_last >= {window_start} AND sell_first <= {window_end}"
    )


def _count_matches_by_sweep(
    burst_pairs: DataFrame, timed_trades: DataFrame, within: int
) -> DataFrame:
    """Count matches with a linear-time sweep line. Each buy is an interval extending `within` on either side."""
    unpivot_sides = (
        f"stack(2, '{SELL}', seller, sell_period, '{BUY}', buyer, buy_period)"
    )
    pair_sides = burst_pairs.selectExpr(
        *_BURST_PAIR_KEYS, f"{unpivot_sides} AS (order_type, trader_id, period)"
    )
    burst_keys = [*LOT_KEYS, "order_type", "trader_id", "period"]
    bucketed_trades = timed_trades.withColumn(
        "period", time_bucket("trade_micros", 2 * within)
    )
    # Pre-aggregate duplicate trades before the join fans them out to every pair containing their burst.
    burst_trades = join_summary(
        bucketed_trades,
        pair_sides.select(*burst_keys).distinct(),
        burst_keys,
        "left_semi",
    )
    trade_counts = join_on_hash(
        burst_trades.groupBy(*burst_keys, "trade_micros").count(),
        pair_sides,
        burst_keys,
    )
    # On timestamp ties, sells sort after interval starts and before interval ends, so both bounds are inclusive.
    open_event, sell_event, close_event = -1, 0, 1
    events_sql = f"""inline(if(order_type = '{SELL}',
        array(struct(trade_micros AS moment, {sell_event} AS event)),
        array(struct(trade_micros - {within} AS moment, {open_event} AS event),
              struct(trade_micros + {within} AS moment, {close_event} AS event))))"""
    timeline = Timeline.of(
        materialize(trade_counts).selectExpr("*", events_sql),
        _BURST_PAIR_KEYS,
        ["moment", "event"],
    )
    return (
        timeline.scan(open_buys=Sum("-event * count", "before"))
        .rows.where(f"event = {sell_event} AND open_buys > 0")
        .selectExpr(
            "seller",
            "buyer",
            *LOT_KEYS,
            "count * open_buys AS matches",
            "moment AS sell_first",
            "moment AS sell_last",
        )
    )


def _filter_cycle_candidates(timed_trades: DataFrame) -> DataFrame:
    """Keep trades whose trader both bought and sold that symbol and quantity, a precondition for a cycle."""
    holding_keys = ["trader_id", "stock_symbol", "quantity"]
    has_both_sides = expr(
        f"any(order_type = '{BUY}') AND any(order_type = '{SELL}') AS both_sides"
    )
    two_sided_holdings = (
        timed_trades.groupBy(*holding_keys).agg(has_both_sides).where("both_sides")
    )
    candidates = join_summary(
        timed_trades, two_sided_holdings, holding_keys, "left_semi"
    )
    return materialize(
        candidates.select(*holding_keys, "price", "order_type", "trade_micros")
    )


def _build_transfer_edges(timed_trades: DataFrame, within: int) -> DataFrame:
    """Return distinct share transfers as edges from seller (`source`) to buyer (`target`), with the sell time."""
    sells = timed_trades.where(col("order_type") == SELL).select(
        *LOT_KEYS,
        col("trader_id").alias("seller"),
        col("trade_micros").alias("sell_first"),
        col("trade_micros").alias("sell_last"),
        time_bucket("trade_micros", 2 * within).alias("reached_period"),
    )
    return (
        _join_buyers(sells.distinct(), timed_trades, within)
        .selectExpr(
            "stock_symbol",
            "quantity",
            "seller AS source",
            "buyer AS target",
            "sell_first AS sold_at",
        )
        .distinct()
    )
