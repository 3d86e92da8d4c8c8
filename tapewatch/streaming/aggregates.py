"""Monitors implemented as streaming aggregations backed by Spark's state store.

Partial aggregation runs before the shuffle, so a hot key sends only one row per task to the state store.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from tapewatch.functions.measures import notional
from tapewatch.operators.cleaning import filter_timed_trades, filter_valid_trades
from tapewatch.operators.feed_audit import LABEL_COUNTS, feed_summary
from tapewatch.operators.scoring import DEFAULT_THRESHOLDS
from tapewatch.sources.epochs import Epoch, MergeOnReadTable
from tapewatch.streaming.monitor import Monitor


@dataclass
class FeedTotals(Monitor):
    """Running totals of all, suspicious and normal feed records as of each batch."""

    output_mode = "complete"
    reads = ("is_suspicious",)

    def __post_init__(self) -> None:
        schema = dict.fromkeys(["batch_id", *LABEL_COUNTS], "bigint")
        self._totals = MergeOnReadTable(
            self.spark, f"{self.folder}/feed_totals", schema, ["batch_id"]
        )

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return feed_summary(records_df, "batch_id")

    def store(self, df: DataFrame, epoch: Epoch) -> None:
        # An unpartitioned window is safe here because there is only one row per batch.
        running_totals = {
            name: F.sum(name).over(Window.orderBy("batch_id")) for name in LABEL_COUNTS
        }
        self._totals.revise(df.withColumns(running_totals), epoch)

    def result(self) -> DataFrame:
        return self._totals.read()


@dataclass
class SymbolWindows(Monitor):
    """Volume and price range per symbol and tumbling window, updated when late trades arrive.

    By default there is no watermark, so the state retains one row per symbol and window, regardless of trade
    count. Set `max_lateness`, such as ``"30 days"``, to evict old windows with a watermark. Allow a generous
    margin: one producer with a clock running ahead advances the watermark for all producers.
    """

    length: str = "15 minutes"
    large_quantity: int = DEFAULT_THRESHOLDS.order_size
    max_lateness: str | None = None

    output_mode = "update"

    def __post_init__(self) -> None:
        key_schema = {"stock_symbol": "string", "window_start": "timestamp"}
        price_schema = dict.fromkeys(
            ["low_price", "high_price", "weighted_price"], "double"
        )
        schema = {
            **key_schema,
            "trade_count": "bigint",
            "volume": "bigint",
            **price_schema,
            "large_count": "bigint",
        }
        self._windows = MergeOnReadTable(
            self.spark, f"{self.folder}/symbol_windows", schema, list(key_schema)
        )

    def prepare(self, records_df: DataFrame) -> DataFrame:
        trades_df = filter_timed_trades(filter_valid_trades(records_df))
        if self.max_lateness:
            trades_df = trades_df.withWatermark("trade_timestamp", self.max_lateness)
        return trades_df.groupBy(
            "stock_symbol", window("trade_timestamp", self.length)
        ).agg(
            count("*").alias("trade_count"),
            F.sum("quantity").alias("volume"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
            (F.sum(notional()) / F.sum("quantity")).alias("weighted_price"),
            count_if(col("quantity") >= self.large_quantity).alias("large_count"),
        )

    def store(self, df: DataFrame, epoch: Epoch) -> None:
        self._windows.revise(df.withColumn("window_start", col("window.start")), epoch)

    def result(self) -> DataFrame:
        return self._windows.read()
