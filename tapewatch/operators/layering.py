"""Detect layering: placing several orders on one side, trading on the other, then cancelling those orders.

An order is a *layer* for fills that occur at most `within` after its placement and at most `within`
before its first cancellation, which defines a single time interval. A sweep line over the fills and
interval endpoints avoids a pairwise join of a trader's fills and layers, even during heavy activity.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from tapewatch.functions.times import MINUTE
from tapewatch.operators.orders import ORDER_OWNER, usable_events
from tapewatch.plans.intervals import find_max_covering_interval
from tapewatch.plans.joins import join_summary
from tapewatch.plans.timeline import Sum, Timeline
from tapewatch.schema import BUY, CANCEL, FILL, NEW, SELL
from tapewatch.sources.scratch import materialize

# On timestamp ties, fills sort after layer starts and before layer ends, so both bounds are inclusive.
_OPENS, _LOOKS, _CLOSES = -1, 0, 1
_SORT_COLUMNS = ("moment", "event", "order_id")


def detect_layering(
    events: DataFrame, min_layers: int = 3, within: int = MINUTE
) -> DataFrame:
    """Return fills where the same trader had at least `min_layers` layers on the symbol's opposite side.

    An order's terms come only from its first NEW event, and earlier events are ignored. Amended or filled
    orders still count as layers. Fills are deduplicated by order and timestamp, and resent events have no effect.
    """
    sweep_events = _with_open_layers(
        _build_fill_and_layer_events(usable_events(events), within)
    )
    fills = sweep_events.where(f"event = {_LOOKS} AND layer_count >= {min_layers}")
    flagged_owners = fills.select(*ORDER_OWNER).distinct()
    layers = join_summary(
        sweep_events.where(f"event <> {_LOOKS}"),
        flagged_owners,
        ORDER_OWNER,
        "left_semi",
    )
    intervals = (
        layers.groupBy(*ORDER_OWNER, "order_id", "placed", "cancelled")
        .agg(F.min("position").alias("first"), F.max("position").alias("end"))
        .selectExpr(
            "*", "stack(2, true, -placed, false, cancelled) AS (is_placing, extreme)"
        )
    )
    time_bounds = (
        find_max_covering_interval(intervals, [*ORDER_OWNER, "is_placing"], ["extreme"])
        .groupBy(*ORDER_OWNER, "position")
        .agg(
            expr(
                "timestamp_micros(max(if(is_placing, -extreme, NULL))) AS first_placed_at"
            ),
            expr(
                "timestamp_micros(max(if(is_placing, NULL, extreme))) AS last_cancelled_at"
            ),
        )
    )
    return fills.join(time_bounds, [*ORDER_OWNER, "position"]).selectExpr(
        *("order_id", "timestamp_micros(moment) AS filled_at", *ORDER_OWNER),
        *(
            "layer_count",
            "price_levels",
            "layered_quantity",
            "first_placed_at",
            "last_cancelled_at",
        ),
    )


def _build_fill_and_layer_events(events: DataFrame, within: int) -> DataFrame:
    """Build one sweep event per fill, and start and end events per layer with `side` flipped to match its fills."""
    placement = struct(
        col("event_micros").alias("placed"),
        "event_id",
        *ORDER_OWNER,
        "quantity",
        "price",
    )
    first_new = F.min(placement).alias("new")
    orders = (
        events.where(col("event_type") == NEW)
        .groupBy("order_id")
        .agg(first_new)
        .select("order_id", "new.*")
    )
    updates = events.where(col("event_type").isin(FILL, CANCEL)).select(
        "order_id", "event_type", "event_micros"
    )
    valid_updates = join_summary(updates, orders, ["order_id"], "inner").where(
        "event_micros >= placed"
    )
    # For each order, keep one row per fill timestamp and only the earliest cancellation.
    deduplicated = valid_updates.groupBy(
        *("order_id", *ORDER_OWNER, "quantity", "price", "placed"),
        expr(f"if(event_type = '{FILL}', event_micros, NULL) AS filled"),
    ).agg(F.min("event_micros").alias("cancelled"))
    return deduplicated.where(
        f"filled IS NOT NULL OR cancelled - placed <= {2 * within}"
    ).selectExpr(
        *(
            "order_id",
            "trader_id",
            "stock_symbol",
            "quantity",
            "price",
            "placed",
            "cancelled",
        ),
        f"if(filled IS NULL, if(side = '{BUY}', '{SELL}', '{BUY}'), side) AS side",
        f"""inline(if(filled IS NULL,
            array(struct(greatest(placed, cancelled - {within}) AS moment, {_OPENS} AS event),
                  struct(least(placed + {within}, cancelled) AS moment, {_CLOSES} AS event)),
            array(struct(filled AS moment, {_LOOKS} AS event))))""",
    )


def _with_open_layers(events: DataFrame) -> DataFrame:
    """Add each event's `position` and the count, price levels and total quantity of the layers open at that point."""
    by_price = Timeline.of(
        materialize(events), [*ORDER_OWNER, "price"], _SORT_COLUMNS
    ).scan(open=Sum("-event", "before"))
    # A price level is counted from when its first layer opens until its last layer closes.
    level_deltas = by_price.rows.withColumn(
        "price_step", expr("int(open - event > 0) - int(open > 0)")
    )
    running_totals = Timeline.of(level_deltas, ORDER_OWNER, _SORT_COLUMNS).scan(
        position=Sum("1", "before"),
        layer_count=Sum("-event", "before"),
        price_levels=Sum("price_step", "before"),
        layered_quantity=Sum("-event * quantity", "before"),
    )
    return materialize(running_totals.rows)
