"""Queries for compliance reports, the daily pipeline that builds them, and case management."""

from pyspark.sql import DataFrame, SparkSession

from tapewatch.jobs import reporting
from tapewatch.jobs.daily import run_daily
from tapewatch.jobs.evidence import export_evidence
from tapewatch.jobs.recovery_drill import run_rebuild_drill
from tapewatch.operators import casework, reports, risk_views
from tapewatch.queries.common import (
    read_scored_feed,
    create_scratch_warehouse,
    read_staged_history,
    read_valid_feed,
    read_valid_history,
)
from tapewatch.sources.inputs import history_path, read_feed, read_history, read_runs
from tapewatch.sources.scratch import create_scratch_folder
from tapewatch.sources.topics import DEFAULT_TOPIC, FolderTopic


def staged_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view: stored trades with normalized strings and a signed trade value."""
    return reporting.publish_staging_view(spark, history_path(data_dir))


def trader_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features per trader and desk over all stored trades."""
    return reporting.publish_trader_features(
        read_staged_history(spark, data_dir), create_scratch_warehouse(spark)
    )


def trader_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trader and desk a risk band by share of labelled trades, highest risk first."""
    features_df = reports.trader_features(read_staged_history(spark, data_dir))
    report_df = reporting.publish_trader_report(
        features_df, create_scratch_warehouse(spark)
    )
    return reporting.sort_traders_by_risk(report_df)


def flagged_trade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every flagged trade with its score, triggered rules and risk level, highest risk first."""
    flagged_df = read_scored_feed(spark, data_dir).where("is_flagged")
    return reporting.sort_trades_by_risk(
        reporting.publish_trade_report(flagged_df, create_scratch_warehouse(spark))
    )


def build_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the staging view, the trader features and both reports, and summarize their contents."""
    return reporting.build_reports(
        create_scratch_warehouse(spark), history_path(data_dir)
    ).overview()


def report_rebuild_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failed, stalled and successful report rebuilds, and show what readers see after each."""
    return run_rebuild_drill(
        read_history(spark, data_dir), create_scratch_warehouse(spark)
    )


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history, publish and ingest the feed, rebuild the reports and run data quality checks."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.import_history(read_history(spark, data_dir))
    topic = FolderTopic(create_scratch_folder(spark, DEFAULT_TOPIC))
    feed_df = read_feed(spark, data_dir)
    runs_df = read_runs(spark, data_dir)
    return run_daily(
        feed_df, topic, warehouse, runs_df, retry_delay_seconds=0
    ).summary()


def trader_band_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an audit trail of each trader's risk band as of each run."""
    return reporting.publish_band_history(
        read_staged_history(spark, data_dir), create_scratch_warehouse(spark)
    )


def desk_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alerts by desk and exchange, with subtotals per desk and a grand total."""
    return risk_views.desk_risk_rollup(read_scored_feed(spark, data_dir))


def symbol_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize alerts per symbol, including the rules triggered and the number of traders involved."""
    return risk_views.symbol_risk_report(read_scored_feed(spark, data_dir))


def top_traders_per_desk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten traders per desk by total risk score."""
    return risk_views.top_traders_per_desk(read_scored_feed(spark, data_dir))


def trader_rule_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trader's risk band from the data rules with their label-based band."""
    return risk_views.trader_rule_risk(read_scored_feed(spark, data_dir))


def trader_size_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traders whose trade size distribution has drifted from their historical baseline."""
    return risk_views.trader_size_drift(
        read_valid_feed(spark, data_dir), read_valid_history(spark, data_dir)
    )


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alerts into cases by trader, symbol and proximity in time."""
    return casework.alert_cases(read_scored_feed(spark, data_dir))


def alert_evidence_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each high-risk trade with the trader's surrounding trades in that symbol."""
    return export_evidence(
        read_valid_feed(spark, data_dir), create_scratch_warehouse(spark)
    ).selectExpr(
        "record_id",
        "trade_id",
        "trader_id",
        "stock_symbol",
        "trade_timestamp",
        "risk_score",
        "trades_before.record_id AS records_before",
        "trades_after.record_id AS records_after",
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample, stratified by batch and risk level, for manual review of the rules."""
    return casework.review_sample(read_scored_feed(spark, data_dir))
