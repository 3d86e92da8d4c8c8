"""Reconstruct each symbol's best bid, best ask and depth over time from order state transitions.

Replaying a book event by event would put a high-volume symbol's whole day in one task. Instead, depths
are computed as running sums, and the best price as a maximum over the open price levels.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tapewatch.functions.times import DAY, time_bucket
from tapewatch.plans.intervals import find_max_covering_interval
from tapewatch.plans.timeline import Nearest, Sum, Timeline
from tapewatch.schema import BUY
from tapewatch.sources.scratch import materialize

_BOOK_KEYS = ("stock_symbol", "day")
# `appeal` is a level's signed price (positive for bids, negative for asks), so each side's best is its maximum.
_SIDE_CONDITIONS = {"bid": "appeal > 0", "ask": "appeal < 0"}
_QUOTE_COLUMNS = [
    f"{side}_{measure}"
    for side in _SIDE_CONDITIONS
    for measure in ("price", "quantity", "depth")
]


def build_order_book_history(transitions: DataFrame) -> DataFrame:
    """Return each symbol's top of book and depth per side, at every timestamp where any of them changes.

    `transitions` is the output of `apply_events`. An order rests until it closes or the UTC day it was
    placed ends, so each day's book starts empty. An empty side has a null price and zero quantity and
    depth. Orders are not matched against each other, so the book may be crossed (bid above ask).
    """
    level_changes = _rank_level_changes(transitions)
    level_timeline = Timeline.of(
        level_changes, [*_BOOK_KEYS, "appeal"], ["position"]
    ).scan(resting=Sum("change", "before"), next_change=Nearest("position", "after"))
    intervals = level_timeline.rows.selectExpr(
        *(*_BOOK_KEYS, "appeal", "appeal > 0 AS is_bid", "resting + change AS shares"),
        *("position AS first", "coalesce(next_change, changes_that_day) AS end"),
    )
    best_levels = find_max_covering_interval(
        intervals.where("shares > 0"), [*_BOOK_KEYS, "is_bid"], ["appeal", "shares"]
    )

    agg_exprs = {"event_micros": "max(event_micros)"}
    for side, side_condition in _SIDE_CONDITIONS.items():
        agg_exprs[f"{side}_price"] = f"max(if({side_condition}, abs(appeal), NULL))"
        agg_exprs[f"{side}_quantity"] = f"max(if({side_condition}, shares, 0))"
        agg_exprs[f"{side}_depth"] = f"max({side}_depth)"
    quotes = (
        level_changes.where("ends_instant")
        .select(*_BOOK_KEYS, "position", "event_micros", "bid_depth", "ask_depth")
        .unionByName(best_levels, allowMissingColumns=True)
        .groupBy(*_BOOK_KEYS, "position")
        .agg(*[F.expr(expr).alias(name) for name, expr in agg_exprs.items()])
        .where("event_micros IS NOT NULL")
    )
    quote = f"struct({', '.join(_QUOTE_COLUMNS)})"
    with_previous = Timeline.of(materialize(quotes), _BOOK_KEYS, ["position"]).scan(
        previous=Nearest(quote, "before")
    )
    return with_previous.rows.where(
        f"coalesce({quote} <> previous, bid_depth + ask_depth > 0)"
    ).selectExpr(
        "stock_symbol", "timestamp_micros(event_micros) AS event_time", *_QUOTE_COLUMNS
    )


def _rank_level_changes(transitions: DataFrame) -> DataFrame:
    """Return the net `change` per price level and timestamp, with its `position` in the day and resulting depths."""
    day = time_bucket("event_micros", DAY)
    deltas = transitions.where(
        col("reason").isNull() & (day == time_bucket("placed_micros", DAY))
    ).select(
        "stock_symbol",
        day.alias("day"),
        "event_micros",
        "side",
        F.expr(
            "stack(2, price_before, -remaining_before, price, remaining) AS (price, change)"
        ),
    )
    level_changes = (
        deltas.where("change <> 0")
        .groupBy(
            *_BOOK_KEYS,
            "event_micros",
            F.expr(f"if(side = '{BUY}', price, -price) AS appeal"),
        )
        .agg(F.sum("change").alias("change"))
    )
    depth_deltas = {
        f"{side}_depth": f"if({condition}, change, 0)"
        for side, condition in _SIDE_CONDITIONS.items()
    }
    ranked = Timeline.of(
        level_changes.where("change <> 0"), _BOOK_KEYS, ["event_micros", "appeal"]
    ).scan(
        position=Sum("1", "before"),
        changes_that_day=Sum("1", "all"),
        next_micros=Nearest("event_micros", "after"),
        **{depth: Sum(delta, "before") for depth, delta in depth_deltas.items()},
    )
    new_depths = {
        depth: F.expr(f"{depth} + {delta}") for depth, delta in depth_deltas.items()
    }
    is_last_at_time = F.expr("next_micros IS DISTINCT FROM event_micros")
    return materialize(
        ranked.rows.withColumns({**new_depths, "ends_instant": is_last_at_time}).drop(
            "next_micros"
        )
    )
