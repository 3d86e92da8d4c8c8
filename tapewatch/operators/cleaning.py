"""Validate and normalize trade records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, expr, unix_micros, upper

from tapewatch.functions.evaluation import evaluate_once
from tapewatch.functions.measures import notional
from tapewatch.functions.times import parse_trade_time

# Maps each rejection reason to the condition a valid trade must satisfy, in order of precedence.
# Spark sorts NaN above infinity, so the last condition rejects both.
VALIDATION_RULES = {
    "no_trade_id": "trade_id IS NOT NULL",
    "no_trader_id": "trader_id IS NOT NULL",
    "no_stock_symbol": "stock_symbol IS NOT NULL",
    "no_quantity": "quantity IS NOT NULL",
    "no_price": "price IS NOT NULL",
    "bad_quantity": "quantity > 0",
    "bad_price": "price > 0 AND price < double('Infinity')",
}

# Trade fields required by `filter_valid_trades`.
CLEANING_FIELDS = (
    "trade_id",
    "trader_id",
    "stock_symbol",
    "order_type",
    "quantity",
    "price",
)

# Canonical sort order for timed trades.
TRADE_ORDER = ("trade_micros", "record_id")


def filter_valid_trades(records: DataFrame) -> DataFrame:
    """Return records that pass every validation rule, with symbol and side uppercased.

    Values are not trimmed and rows are not deduplicated, so the data quality checks can report both issues.
    """
    return records.where(" AND ".join(VALIDATION_RULES.values())).withColumns(
        {"stock_symbol": upper("stock_symbol"), "order_type": upper("order_type")}
    )


def rejection_reason() -> Column:
    """Return the first validation rule a record fails, or null if it passes `filter_valid_trades`."""
    cases = " ".join(
        f"WHEN NOT ({condition}) THEN '{reason}'"
        for reason, condition in VALIDATION_RULES.items()
    )
    return expr(f"CASE {cases} END")


def with_trade_time(trades: DataFrame) -> DataFrame:
    """Add `trade_timestamp`, which is null if the source timestamp cannot be parsed."""
    return trades.withColumn("trade_timestamp", parse_trade_time("timestamp"))


def filter_timed_trades(trades: DataFrame) -> DataFrame:
    """Return trades with a parseable timestamp, adding it as `trade_timestamp` and `trade_micros`."""
    return (
        trades.withColumn(
            "trade_timestamp", evaluate_once(parse_trade_time("timestamp"))
        )
        .where("trade_timestamp IS NOT NULL")
        .withColumn("trade_micros", unix_micros("trade_timestamp"))
    )


def with_ingestion_time(trades: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Add `ingestion_timestamp`: the batch's run start time, or the current timestamp if `runs` is omitted.

    The value is null for batches missing from `runs`.
    """
    if runs is None:
        return trades.withColumn("ingestion_timestamp", current_timestamp())
    run_starts = runs.selectExpr("batch_id AS _run", "started_at AS _run_start")
    return (
        trades.join(run_starts, expr("batch_id = _run"), "left")
        .withColumn("ingestion_timestamp", col("_run_start"))
        .drop("_run", "_run_start")
    )


def clean_trades(records: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Return valid trades with their trade time, ingestion time and recomputed notional value.

    This transformation is idempotent.
    """
    trades = with_ingestion_time(with_trade_time(filter_valid_trades(records)), runs)
    return trades.withColumn("trade_value_calc", notional())
