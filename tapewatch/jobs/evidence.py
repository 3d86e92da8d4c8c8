"""Export high-risk trades and their surrounding trades for analyst review."""

from pyspark.sql import DataFrame

from tapewatch.functions.times import utc_date
from tapewatch.operators.casework import collect_alert_evidence
from tapewatch.operators.scoring import DEFAULT_THRESHOLDS, Thresholds
from tapewatch.sources.tables import cluster_for_write, create_overwrite_writer
from tapewatch.sources.warehouse import Warehouse

EVIDENCE_TABLE = "alert_evidence"

# By default, Spark's JSON writer truncates timestamps to milliseconds and uses the session time zone.
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def export_evidence(
    trades: DataFrame, warehouse: Warehouse, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Overwrite alert_evidence with one JSON record per alert, partitioned by UTC trade date, and read it back.

    The output is JSON Lines, since one file per alert would create too many small files.
    """
    path = warehouse.path(EVIDENCE_TABLE)
    evidence = collect_alert_evidence(trades, thresholds).withColumn(
        "trade_date", utc_date("unix_micros(trade_timestamp)")
    )
    writer = create_overwrite_writer(
        cluster_for_write(evidence, "trade_date"), ["trade_date"]
    )
    writer.options(**_JSON_TIMESTAMP_OPTIONS).json(path, ignoreNullFields=False)
    return (
        warehouse.spark.read.schema(evidence.schema)
        .options(**_JSON_TIMESTAMP_OPTIONS)
        .json(path)
    )
