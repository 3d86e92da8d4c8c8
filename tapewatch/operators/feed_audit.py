"""Audit the incoming feed for volume, data quality, latency and completeness."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    shiftright,
    unix_micros,
    when,
)

from tapewatch.functions.measures import notional
from tapewatch.functions.times import (
    REGULAR_HOURS,
    SECOND,
    TradingHours,
    is_weekend,
    time_bucket,
    time_of_day,
)
from tapewatch.operators.cleaning import filter_valid_trades
from tapewatch.operators.quality import TRADE_TERMS
from tapewatch.operators.scoring import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    count_trades_per_batch,
    score_trades,
)
from tapewatch.plans.joins import join_summary
from tapewatch.plans.ranks import compute_bucketed_percentiles
from tapewatch.plans.timeline import Nearest, Timeline
from tapewatch.schema import TRADE
from tapewatch.sources.scratch import materialize

# Counts of feed records by upstream label. A null label counts as normal.
LABEL_COUNTS = {
    "total_count": "count(*)",
    "suspicious_count": "count_if(is_suspicious)",
    "normal_count": "count_if(is_suspicious IS NOT TRUE)",
}


def feed_summary(records: DataFrame, *keys: str) -> DataFrame:
    """Count total, suspicious and normal records, optionally grouped by `keys`. Supports streaming DataFrames."""
    return records.groupBy(*keys).agg(
        *[expr(count_sql).alias(name) for name, count_sql in LABEL_COUNTS.items()]
    )


def filter_labelled_trades(records: DataFrame) -> DataFrame:
    """Return records labelled suspicious upstream, with their raw values."""
    columns = ("record_id", "suspicious_type", "trader_id", "stock_symbol", "quantity")
    return records.where("is_suspicious").select(*columns)


def batch_summary(
    records: DataFrame, runs: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count received, valid and flagged records per run, with zeros for empty runs."""
    received_counts = records.groupBy("batch_id").agg(count("*").alias("received"))
    valid_counts = count_trades_per_batch(
        score_trades(filter_valid_trades(records), thresholds)
    )
    return (
        runs.select("batch_id", "started_at")
        .join(received_counts, "batch_id", "full")
        .join(valid_counts, "batch_id", "left")
        .fillna(0)
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Count null, invalid and distinct values per trade field and batch, to detect a faulty producer.

    `odd_count` covers empty or space-padded strings, and non-positive or non-finite numbers.
    """

    def build_stack_entry(field: str, sql_type: str) -> str:
        text, number = (
            (field, "NULL") if sql_type in ("string", "boolean") else ("NULL", field)
        )
        return f"'{field}', CAST({text} AS string), CAST({number} AS double)"

    stack_entries = ", ".join(
        build_stack_entry(field, sql_type) for field, sql_type in TRADE.items()
    )
    is_invalid = """
        text = '' OR startswith(text, ' ') OR endswith(text, ' ') OR number <= 0 OR number >= double('Infinity')
    """
    is_null = "text IS NULL AND number IS NULL"
    return (
        records.selectExpr(
            "batch_id",
            f"stack({len(TRADE)}, {stack_entries}) AS (field_name, text, number)",
        )
        .groupBy("batch_id", "field_name", "text", "number")
        .count()
        .groupBy("batch_id", "field_name")
        .agg(
            expr("sum(count) AS row_count"),
            expr(f"sum(if({is_null}, count, 0)) AS null_count"),
            expr(f"sum(if({is_invalid}, count, 0)) AS odd_count"),
            expr(f"count_if(NOT ({is_null})) AS distinct_count"),
        )
    )


def notional_mismatches(trades: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return trades whose reported value is null, non-finite, or not within `tolerance` of quantity * price."""
    reported_value = col("trade_value")
    within_tolerance = F.abs(reported_value - notional()) <= tolerance
    return trades.where(reported_value.isNull() | ~within_tolerance).select(
        "record_id",
        "trade_id",
        "trader_id",
        "quantity",
        "price",
        "trade_value",
        F.round(notional(), 2).alias("expected_value"),
        when(reported_value.isNull(), "missing").otherwise("differs").alias("problem"),
    )


def off_hours_trades(
    timed_trades: DataFrame, hours: TradingHours = REGULAR_HOURS
) -> DataFrame:
    """Return trades outside trading hours, which may indicate clock skew or off-market trading."""
    trade_time = time_of_day("trade_micros")
    reason = (
        when(is_weekend("trade_micros"), "weekend")
        .when(trade_time < hours.opens, "before_open")
        .when(trade_time > hours.closes, "after_close")
    )
    columns = ("record_id", "trade_id", "trader_id", "stock_symbol", "trade_timestamp")
    return timed_trades.select(*columns, reason.alias("reason")).where(
        "reason IS NOT NULL"
    )


def amended_trades(
    incoming: DataFrame,
    stored: DataFrame,
    size_limit: int = DEFAULT_THRESHOLDS.order_size,
) -> DataFrame:
    """Return trades whose quantity or price differs across their stored and incoming reports.

    Reports are grouped by trade ID, trader and symbol. A change counts even if a later report reverts
    it. `crosses_size_limit` is true if some, but not all, reports have a quantity of at least `size_limit`.
    """
    key_cols = ("trade_id", "trader_id", "stock_symbol")
    value_cols = ("quantity", "price")
    reports = incoming.select(*key_cols, *value_cols, "batch_id").union(
        stored.select(*key_cols, *value_cols, lit(None))
    )
    return (
        reports.groupBy(*key_cols)
        .agg(
            count("*").alias("report_count"),
            count_if(isnull("batch_id")).alias("stored_count"),
            *[
                expr(f"{agg}({column}) AS {agg}_{column}")
                for column in value_cols
                for agg in ("min", "max")
            ],
            F.max("batch_id").alias("last_batch_id"),
        )
        .where("min_quantity < max_quantity OR min_price < max_price")
        .withColumn(
            "crosses_size_limit",
            expr(f"min_quantity < {size_limit} AND max_quantity >= {size_limit}"),
        )
    )


def reconcile_with_history(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify incoming trades whose ID is already stored as 'resent' (unchanged) or 'changed'.

    The few IDs present on both sides are found first with a single aggregation by ID. The joins then
    use one row per ID and one per version, so duplicate IDs on both sides cannot cause join fan-out.
    """
    id_occurrences = stored.selectExpr(
        "trade_id", "true AS is_stored", "ingestion_timestamp"
    ).unionByName(
        incoming.selectExpr("trade_id", "false AS is_stored"), allowMissingColumns=True
    )
    shared_ids = materialize(
        id_occurrences.groupBy("trade_id")
        .agg(
            count("*").alias("sightings"),
            count_if("is_stored").alias("stored_rows"),
            F.max("ingestion_timestamp").alias("last_stored_at"),
        )
        .where("stored_rows > 0 AND stored_rows < sightings")
    )
    version_keys = ["trade_id", *TRADE_TERMS]
    stored_versions = (
        join_summary(stored, shared_ids, ["trade_id"], "left_semi")
        .select(*version_keys)
        .distinct()
    )
    existing_trades = join_summary(incoming, shared_ids, ["trade_id"], "inner")
    return (
        join_summary(
            existing_trades,
            stored_versions.withColumn("status", lit("resent")),
            version_keys,
            like=incoming,
        )
        .select(
            "record_id",
            "batch_id",
            "trade_id",
            "stored_rows",
            "last_stored_at",
            "status",
        )
        .fillna({"status": "changed"})
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find offset gaps (lost messages) and offset resets (a recreated partition) in each topic partition."""
    timeline = Timeline.of(
        materialize(_build_offset_ranges(messages)),
        ["topic_partition"],
        ["batch_id", "first_offset"],
    )
    ranges_with_previous = timeline.scan(
        previous=Nearest("struct(batch_id, last_offset)", "before")
    ).rows
    return (
        ranges_with_previous.withColumn(
            "step", expr("first_offset - previous.last_offset")
        )
        .where("step <> 1")
        .selectExpr(
            "topic_partition",
            "batch_id",
            "first_offset AS msg_offset",
            "previous.batch_id AS previous_batch_id",
            "previous.last_offset AS previous_offset",
            "if(step > 0, 'gap', 'reset') AS kind",
            "if(step > 0, step - 1, NULL) AS missing_messages",
        )
    )


def _build_offset_ranges(messages: DataFrame) -> DataFrame:
    """Build ranges of up to 64 consecutive offsets, using bitmaps to shuffle one bit per message instead of a row."""

    def decode_offsets(bitmap: str) -> str:
        return f"filter(sequence(block * 64, block * 64 + 63), n -> bit_get({bitmap}, int(n & 63)) = 1)"

    starts = decode_offsets("held & ~shiftleft(held, 1)")
    ends = decode_offsets("held & ~shiftrightunsigned(held, 1)")
    return (
        messages.groupBy(
            "topic_partition", "batch_id", shiftright("msg_offset", 6).alias("block")
        )
        .agg(expr("bit_or(shiftleft(1L, int(msg_offset & 63))) AS held"))
        .selectExpr(
            "*", f"inline(arrays_zip({starts}, {ends})) AS (first_offset, last_offset)"
        )
        .drop("block", "held")
    )


def ingestion_lag(timed_trades: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute ingestion lag statistics per run. A trade is late if it predates the previous run's start.

    Percentiles are exact. Batches missing from `runs` are excluded.
    """
    # An unpartitioned window is safe here because there is only one row per run.
    earlier_runs = Window.orderBy("run_start").rangeBetween(
        Window.unboundedPreceding, -1
    )
    run_starts = runs.select("batch_id", unix_micros("started_at").alias("run_start"))
    run_starts = run_starts.withColumn(
        "previous_start", F.max("run_start").over(earlier_runs)
    )
    lags = timed_trades.join(run_starts, "batch_id").withColumn(
        "lag", expr("run_start - trade_micros")
    )
    lags = lags.withColumn("second", time_bucket("lag", SECOND))
    histogram = materialize(
        lags.groupBy("batch_id", "second").agg(
            count("*").alias("count"),
            expr("count_if(trade_micros < previous_start) AS late"),
            F.max("lag").alias("longest"),
        )
    )
    totals = histogram.groupBy("batch_id").agg(
        F.sum("count").alias("trade_count"),
        expr("sum(if(second < 0, count, 0)) AS ahead_count"),
        F.sum("late").alias("late_count"),
        F.max("longest").alias("max_lag_micros"),
    )
    percentile_levels = {"median_lag_micros": 50, "p95_lag_micros": 95}
    percentiles = compute_bucketed_percentiles(
        lags, histogram, ["batch_id"], "second", "lag", percentile_levels
    )
    return totals.join(percentiles, "batch_id").select(
        "batch_id",
        "trade_count",
        "ahead_count",
        "late_count",
        *percentile_levels,
        "max_lag_micros",
    )
