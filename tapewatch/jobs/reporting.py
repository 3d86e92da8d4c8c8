"""Publish the staging view and report tables, and run data quality checks on their source data."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from tapewatch.jobs.backfill import current_alerts
from tapewatch.operators import reports
from tapewatch.operators.quality import build_quality_report
from tapewatch.operators.scoring import DEFAULT_THRESHOLDS, Thresholds, score_trades
from tapewatch.operators.staging import stage_trades, build_staging_sql
from tapewatch.schema import HISTORY
from tapewatch.sources.catalog import register_external_table, create_or_replace_view
from tapewatch.sources.tables import read_table
from tapewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGING_VIEW = "stg_trades"
TRADER_FEATURES = "int_trader_features"
TRADER_REPORT = "mart_trader_risk"
TRADE_REPORT = "mart_flagged_trades"
BAND_HISTORY = "trader_band_history"
QUALITY_REPORT = "quality_report"

MODELS = (STAGING_VIEW, TRADER_FEATURES, TRADER_REPORT, TRADE_REPORT)

_STAGING_SOURCE = "stg_trades_source"


@dataclass(frozen=True)
class Reports:
    """DataFrames that read the models published by one build."""

    staged: DataFrame
    trader_features: DataFrame
    trader_risk: DataFrame
    flagged_trades: DataFrame

    @classmethod
    def published(cls, spark: SparkSession, database: str) -> "Reports":
        """Load the published models by name from the catalog. Works from any session."""
        return cls(*(spark.table(f"`{database}`.{name}") for name in MODELS))

    def overview(self) -> DataFrame:
        """Return the row count and total share quantity per model, by risk band where applicable."""

        def select_overview_columns(
            model: str, df: DataFrame, band_expr: str, quantity_col: str
        ) -> DataFrame:
            return df.selectExpr(
                f"'{model}' AS model",
                f"{band_expr} AS band",
                f"bigint({quantity_col}) AS shares",
            )

        return (
            select_overview_columns(STAGING_VIEW, self.staged, "'ALL'", "quantity")
            .union(
                select_overview_columns(
                    TRADER_FEATURES, self.trader_features, "'ALL'", "total_quantity"
                )
            )
            .union(
                select_overview_columns(
                    TRADER_REPORT,
                    self.trader_risk,
                    "trader_risk_label",
                    "total_quantity",
                )
            )
            .union(
                select_overview_columns(
                    TRADE_REPORT, self.flagged_trades, "risk_level", "quantity"
                )
            )
            .groupBy("model", "band")
            .agg(count("*").alias("row_count"), F.sum("shares").alias("total_quantity"))
        )


@dataclass(frozen=True)
class CheckResults:
    """The published quality report and its failed checks, formatted as ``check:column``."""

    report: DataFrame
    failed: list[str]


def read_staged(spark: SparkSession, raw_path: str) -> DataFrame:
    """Read the current raw trades at `raw_path` and apply the staging transformation."""
    return stage_trades(read_table(spark, raw_path, HISTORY))


def publish_staging_view(spark: SparkSession, raw_path: str) -> DataFrame:
    """Create the persistent view stg_trades over the raw trades at `raw_path`, using their fixed schema.

    The view is not materialized, so it also includes trades written later.
    """
    register_external_table(spark, _STAGING_SOURCE, raw_path, HISTORY)
    create_or_replace_view(spark, STAGING_VIEW, build_staging_sql(_STAGING_SOURCE))
    return spark.table(STAGING_VIEW)


def register_sql_views(warehouse: Warehouse) -> None:
    """Register the fact tables, the staging view and all published tables for use in ``spark.sql``."""
    spark = warehouse.spark
    publish_staging_view(spark, warehouse.open_raw_trades())
    for name, table in warehouse.fact_tables().items():
        table.createOrReplaceTempView(name)
    warehouse.declare_published()


def publish_trader_features(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    return warehouse.publish(TRADER_FEATURES, reports.trader_features(staged))


def publish_trader_report(features: DataFrame, warehouse: Warehouse) -> DataFrame:
    return warehouse.publish(TRADER_REPORT, reports.build_trader_risk_report(features))


def publish_trade_report(flagged: DataFrame, warehouse: Warehouse) -> DataFrame:
    return warehouse.publish(TRADE_REPORT, reports.build_flagged_trade_report(flagged))


def publish_band_history(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    return warehouse.publish(BAND_HISTORY, reports.trader_band_history(staged))


def sort_traders_by_risk(report: DataFrame) -> DataFrame:
    """Sort the trader report by descending suspicious rate. Applied on read, as files have no global order."""
    return report.orderBy(desc("suspicious_rate_pct"), *reports.TRADER_DESK_KEYS)


def sort_trades_by_risk(stored_report: DataFrame) -> DataFrame:
    """Sort a file-backed trade report by descending risk score.

    Rows with equal sort keys land in one partition. To avoid skew, the trade id breaks ties within the
    four score values, and the file row index breaks ties between duplicates of a trade.
    """
    return stored_report.orderBy(desc("risk_score"), "trade_id", "_metadata.row_index")


def build_reports(
    warehouse: Warehouse,
    raw_path: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> Reports:
    """Publish the staging view and fully refresh the three report tables in dependency order.

    By default the reports are built from the warehouse's raw trades and alerts, including backfills.
    If `raw_path` is given, they are built from that table instead, and alerts are computed by scoring
    each ingestion as a batch. A table is left unchanged if its rebuild fails.
    """
    staged = publish_staging_view(
        warehouse.spark, raw_path or warehouse.open_raw_trades()
    )
    features = publish_trader_features(staged, warehouse)
    trader_risk = publish_trader_report(features, warehouse)
    if raw_path:
        with_symbol = staged.where("stock_symbol IS NOT NULL")
        flagged = score_trades(with_symbol, thresholds, ["ingestion_timestamp"]).where(
            "is_flagged"
        )
    else:
        flagged = current_alerts(warehouse)
    return Reports(
        staged, features, trader_risk, publish_trade_report(flagged, warehouse)
    )


def check_trades(warehouse: Warehouse, raw_path: str | None = None) -> CheckResults:
    """Run all data quality checks on the staged trades and publish the results to the quality_report table."""
    staged = read_staged(warehouse.spark, raw_path or warehouse.open_raw_trades())
    report = warehouse.publish(QUALITY_REPORT, build_quality_report(staged))
    failed = []
    for check in report.where("NOT passed").collect():
        log.warning(
            "check %s on %s has %d failures",
            check.check_name,
            check.column_name,
            check.failures,
        )
        failed.append(f"{check.check_name}:{check.column_name}")
    return CheckResults(report, sorted(failed))
