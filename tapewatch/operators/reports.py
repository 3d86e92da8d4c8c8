"""Build trader features and the two compliance reports from stored trades."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lead, try_divide

from tapewatch.functions.measures import rate_pct, risk_level, trader_band
from tapewatch.schema import FLAGGED_TRADES, SPOOFING, WASH_TRADE

# Traders are reported per desk, so one trader can have several risk bands.
TRADER_DESK_KEYS = ("trader_id", "trader_desk")

# Output column -> (SQL aggregate over trades, function that merges partial aggregates).
_TOTAL_AGGREGATES = {
    "total_trades": ("count(*)", F.sum),
    "total_quantity": ("sum(quantity)", F.sum),
    "max_quantity": ("max(quantity)", F.max),
    "total_trade_value": ("sum(trade_value)", F.sum),
    "valued_trades": ("count(trade_value)", F.sum),
    "suspicious_trade_count": ("count_if(is_suspicious)", F.sum),
    "wash_trade_count": (f"count_if(suspicious_type = '{WASH_TRADE}')", F.sum),
    "spoofing_count": (f"count_if(suspicious_type = '{SPOOFING}')", F.sum),
    "first_trade_at": ("min(ingestion_timestamp)", F.min),
    "last_trade_at": ("max(ingestion_timestamp)", F.max),
}


def trader_totals(trades: DataFrame) -> DataFrame:
    """Compute counts, sums and min/max values per trader and desk. Unlike means and rates, these can be merged."""
    agg_exprs = [
        F.expr(expr).alias(name) for name, (expr, _) in _TOTAL_AGGREGATES.items()
    ]
    return trades.groupBy(*TRADER_DESK_KEYS).agg(*agg_exprs)


def merge_totals(totals: DataFrame) -> DataFrame:
    """Merge partial totals into one row per trader and desk, equivalent to aggregating all their trades at once."""
    return totals.groupBy(*TRADER_DESK_KEYS).agg(
        *[merge(name).alias(name) for name, (_, merge) in _TOTAL_AGGREGATES.items()]
    )


def features_from_totals(totals: DataFrame) -> DataFrame:
    """Derive trader features from the totals, adding averages and the percentage of trades labelled suspicious."""
    return totals.select(
        *TRADER_DESK_KEYS,
        "total_trades",
        "total_quantity",
        try_divide("total_quantity", "total_trades").alias("avg_quantity"),
        "max_quantity",
        "total_trade_value",
        try_divide("total_trade_value", "valued_trades").alias("avg_trade_value"),
        "suspicious_trade_count",
        "wash_trade_count",
        "spoofing_count",
        rate_pct("suspicious_trade_count", "total_trades").alias("suspicious_rate_pct"),
        "first_trade_at",
        "last_trade_at",
    )


def trader_features(staged_trades: DataFrame) -> DataFrame:
    """Compute features per trader and desk. First and last trade timestamps use ingestion time, not trade time."""
    return features_from_totals(trader_totals(staged_trades))


def build_trader_risk_report(features: DataFrame) -> DataFrame:
    """Assign a risk band per trader and desk, based on the percentage of trades labelled suspicious."""
    return features.drop("avg_trade_value").withColumn(
        "trader_risk_label", trader_band("suspicious_rate_pct")
    )


def build_flagged_trade_report(flagged_trades: DataFrame) -> DataFrame:
    """Return each flagged trade with its risk level.

    The upstream label counts toward the score but has no column, so the rule columns may not sum to the score.
    """
    columns = [
        name for name in FLAGGED_TRADES if name not in ("batch_id", "trade_timestamp")
    ]
    return flagged_trades.select(*columns, risk_level("risk_score").alias("risk_level"))


def trader_band_history(staged_trades: DataFrame) -> DataFrame:
    """Build an SCD Type 2 risk band history per trader and desk, merging consecutive runs with the same band.

    Trades are pre-aggregated per run, so the windows process one row per run regardless of trade volume.
    """
    run_counts = staged_trades.groupBy(
        *TRADER_DESK_KEYS, col("ingestion_timestamp").alias("valid_from")
    ).agg(count("*").alias("trades"), count_if("is_suspicious").alias("labelled"))
    run_window = Window.partitionBy(*TRADER_DESK_KEYS).orderBy("valid_from")
    return (
        run_counts.withColumns(
            {name: F.sum(name).over(run_window) for name in ("trades", "labelled")}
        )
        .withColumn("opening_rate_pct", rate_pct("labelled", "trades"))
        .withColumn("trader_risk_label", trader_band("opening_rate_pct"))
        .withColumn("previous_label", lag("trader_risk_label").over(run_window))
        .where("trader_risk_label IS DISTINCT FROM previous_label")
        .withColumn("valid_to", lead("valid_from").over(run_window))
        .select(
            *TRADER_DESK_KEYS,
            "valid_from",
            "valid_to",
            "trader_risk_label",
            "opening_rate_pct",
        )
    )
