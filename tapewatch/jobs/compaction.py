"""Compact the stored trades, removing exact duplicates left by retried runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tapewatch.functions.times import utc_date
from tapewatch.schema import HISTORY
from tapewatch.sources.files import Folder
from tapewatch.sources.tables import cluster_for_write, read_table
from tapewatch.sources.warehouse import Warehouse

COMPACTED_TABLE = "compacted_trades"


def compact_history(warehouse: Warehouse, raw_path: str | None = None) -> DataFrame:
    """Overwrite compacted_trades with the deduplicated raw trades, partitioned by UTC ingestion date.

    The source is the warehouse's raw_trades or the table at `raw_path`, and is not modified.
    Duplicates must match on every column. Returns daily row counts before and after compaction.
    """
    spark = warehouse.spark
    source_path = raw_path or warehouse.open_raw_trades()
    if Folder(spark, source_path).overlaps(
        Folder(spark, warehouse.path(COMPACTED_TABLE))
    ):
        raise ValueError(
            f"{COMPACTED_TABLE} is replaced, so it must lie apart from the source"
        )
    raw_df = read_table(spark, source_path, HISTORY).withColumn(
        "ingestion_date", utc_date("unix_micros(ingestion_timestamp)")
    )
    compacted_df = warehouse.replace(
        COMPACTED_TABLE,
        cluster_for_write(raw_df.distinct(), "ingestion_date"),
        ["ingestion_date"],
    )
    stats_before = raw_df.groupBy("ingestion_date").agg(count("*").alias("rows_before"))
    stats_after = compacted_df.groupBy("ingestion_date").agg(
        count("*").alias("rows_after"),
        expr("coalesce(sum(quantity), 0) AS total_quantity"),
    )
    return stats_before.join(stats_after, "ingestion_date")
