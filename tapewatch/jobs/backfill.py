"""Rescore stored batches after a threshold change.

Results are written to the ``alerts`` table, which is partitioned by batch and always reflects the
thresholds each batch was last scored with. flagged_trades still records the alerts raised at ingestion.
The alert report reads a batch from ``alerts`` once its partition exists.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tapewatch.operators.cleaning import with_trade_time
from tapewatch.operators.scoring import Thresholds, apply_rules, score_trades
from tapewatch.schema import FLAGGED_TRADES
from tapewatch.sources.files import Folder
from tapewatch.sources.scratch import materialize
from tapewatch.sources.tables import read_table, overwrite_partitions
from tapewatch.sources.warehouse import Warehouse

ALERT_TABLE = "alerts"
ALERTS = {"record_id": "bigint", **FLAGGED_TRADES}


def store_alerts(
    trades: DataFrame, warehouse: Warehouse, thresholds: Thresholds
) -> None:
    """Score valid trades and overwrite the alert partitions for their batches."""
    alerts = with_trade_time(score_trades(trades, thresholds).where("is_flagged"))
    _overwrite_alert_partitions(trades, materialize(alerts.select(*ALERTS)), warehouse)


def backfill_alerts(
    trades: DataFrame, warehouse: Warehouse, old: Thresholds, new: Thresholds
) -> DataFrame:
    """Overwrite the alerts for the input batches using the `new` thresholds, and return the score changes.

    Baselines do not depend on thresholds, so both scores are computed in one pass. Other batches in the
    table are unaffected, and the operation is idempotent.
    """
    old_scores = score_trades(trades, old).withColumnRenamed("risk_score", "old_score")
    affected_df = apply_rules(old_scores, new).where("old_score > 0 OR risk_score > 0")
    affected_df = materialize(with_trade_time(affected_df).select(*ALERTS, "old_score"))
    _overwrite_alert_partitions(
        trades, affected_df.where("risk_score > 0").drop("old_score"), warehouse
    )
    change = expr(
        "CASE WHEN old_score = 0 THEN 'raised' WHEN risk_score = 0 THEN 'withdrawn' ELSE 'rescored' END"
    )
    return affected_df.where("old_score <> risk_score").select(
        "record_id",
        "batch_id",
        "trade_id",
        "old_score",
        col("risk_score").alias("new_score"),
        change.alias("alert_change"),
    )


def stored_alerts(warehouse: Warehouse) -> DataFrame:
    return read_table(warehouse.spark, warehouse.path(ALERT_TABLE), ALERTS)


def current_alerts(warehouse: Warehouse) -> DataFrame:
    """Return each batch's alerts from its latest rescoring, falling back to those raised at ingestion."""
    flagged_df = warehouse.flagged_trades.read()
    rescored_ids = Folder(warehouse.spark, warehouse.path(ALERT_TABLE)).numbered(
        "batch_id"
    )
    if not rescored_ids:
        return flagged_df
    return flagged_df.where(~col("batch_id").isin(rescored_ids)).unionByName(
        stored_alerts(warehouse).drop("record_id")
    )


def _overwrite_alert_partitions(
    trades: DataFrame, alerts: DataFrame, warehouse: Warehouse
) -> None:
    overwrite_partitions(alerts, warehouse.path(ALERT_TABLE), "batch_id")
    # Dynamic partition overwrite skips partitions with no new rows, so clear batches without alerts explicitly.
    for batch in (
        trades.select("batch_id")
        .distinct()
        .subtract(alerts.select("batch_id").distinct())
        .collect()
    ):
        warehouse.replace(
            f"{ALERT_TABLE}/batch_id={batch.batch_id}", alerts.drop("batch_id").limit(0)
        )
