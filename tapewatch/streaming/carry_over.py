"""Stateful monitors that compare each batch with state from previous batches.

A stateful function per trader or symbol would send all of a hot key's trades to a single task.
Instead, each batch is aggregated to one row per key, the state is updated from those rows, and
the result is joined back to the trades. Batches must arrive in ascending order.
"""

from abc import abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, count_if, expr, lag, lead

from tapewatch.functions.times import HOUR
from tapewatch.operators.cleaning import (
    CLEANING_FIELDS,
    filter_timed_trades,
    filter_valid_trades,
)
from tapewatch.operators.scoring import DEFAULT_THRESHOLDS, Thresholds, score_trades
from tapewatch.plans.joins import join_summary
from tapewatch.schema import TableSchema, trade_fields
from tapewatch.sources.epochs import EpochState, Epoch, EpochTable
from tapewatch.sources.scratch import cached
from tapewatch.streaming.monitor import Monitor

_RECORD_ID_SCHEMA = {"record_id": "bigint", "batch_id": "bigint"}


@dataclass
class _StatefulMonitor(Monitor):
    key: ClassVar[str]
    state_layout: ClassVar[TableSchema]
    alert_table: ClassVar[str]
    alert_layout: ClassVar[TableSchema]

    def __post_init__(self) -> None:
        state_schema = {
            self.key: "string",
            "batch_id": "bigint",
            **self.state_layout,
            "is_latest": "boolean",
        }
        self._state = EpochState(self.spark, f"{self.folder}/state", state_schema)
        self._alerts = EpochTable(
            self.spark, f"{self.folder}/{self.alert_table}", self.alert_layout
        )

    @abstractmethod
    def _summarise(self, trades_df: DataFrame) -> DataFrame:
        """Aggregate trades to one state row per key and batch, ignoring any previous state."""

    @abstractmethod
    def _advance(self, summaries_df: DataFrame, batch_window: WindowSpec) -> DataFrame:
        """Compute each key's state after each batch from its previous state and batch summaries."""

    @abstractmethod
    def _raise_alerts(self, trades_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Return the alerts for this epoch, given the state at each of its batches."""

    def store(self, df: DataFrame, epoch: Epoch) -> None:
        # The previous state row gets a null batch_id, so it sorts before the key's new batches.
        previous_state_df = (
            self._state.received_by(epoch)
            .where("is_latest")
            .drop("batch_id", "is_latest")
        )
        batch_window = Window.partitionBy(self.key).orderBy("batch_id")
        is_latest = lead("batch_id").over(batch_window).isNull()
        with cached(df):
            summaries_df = self._summarise(df).unionByName(
                previous_state_df, allowMissingColumns=True
            )
            state_df = self._state.hand_on(
                self._advance(summaries_df, batch_window).withColumn(
                    "is_latest", is_latest
                ),
                epoch,
            )
            self._alerts.append(
                self._raise_alerts(df, state_df.where("batch_id IS NOT NULL")), epoch
            )

    def result(self) -> DataFrame:
        return self._alerts.read()


@dataclass
class RunningBaselines(_StatefulMonitor):
    """Detects volume spikes against a per-trader exponential moving average of trade quantity.

    Each batch in which a trader is active updates their baseline with their mean quantity, weighted by
    `learning_rate`. Trades are compared with the baseline before their batch, so a first batch has no spikes.
    """

    ratio: float = DEFAULT_THRESHOLDS.volume_ratio
    learning_rate: float = 0.2

    reads = CLEANING_FIELDS
    key = "trader_id"
    state_layout = {"baseline_quantity": "double", "next_baseline": "double"}
    alert_table = "baseline_spikes"
    alert_layout = {
        **_RECORD_ID_SCHEMA,
        **trade_fields("trader_id", "quantity"),
        "baseline_quantity": "double",
        "volume_spike_ratio": "double",
    }

    # Floating-point error in the moving average must not exclude a trade exactly at the threshold.
    _RATIO_TOLERANCE = 1e-9

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return filter_valid_trades(records_df).select(
            *_RECORD_ID_SCHEMA, "trader_id", "quantity"
        )

    def _summarise(self, trades_df: DataFrame) -> DataFrame:
        return trades_df.groupBy("trader_id", "batch_id").agg(
            avg("quantity").alias("next_baseline")
        )

    def _advance(self, summaries_df: DataFrame, batch_window: WindowSpec) -> DataFrame:
        ema_update_sql = (
            f"{1 - self.learning_rate}D * baseline + {self.learning_rate}D * mean"
        )
        ema = expr(
            f"aggregate(slice(means, 2, size(means)), means[0], (baseline, mean) -> {ema_update_sql})"
        )
        return (
            # Collects only one mean per batch in this epoch.
            summaries_df.withColumn(
                "means", collect_list("next_baseline").over(batch_window)
            )
            .withColumn("next_baseline", ema)
            .withColumn("baseline_quantity", lag("next_baseline").over(batch_window))
        )

    def _raise_alerts(self, trades_df: DataFrame, state_df: DataFrame) -> DataFrame:
        return (
            join_summary(trades_df, state_df, ["trader_id", "batch_id"], "inner")
            .withColumn("volume_spike_ratio", expr("quantity / baseline_quantity"))
            .where(col("volume_spike_ratio") >= self.ratio - self._RATIO_TOLERANCE)
        )


@dataclass
class RepeatOffenders(_StatefulMonitor):
    """Escalates traders with a serious alert in at least `min_streak` consecutive batches.

    The streak resets when a trader has trades but no serious alert in a batch. Inactive batches are ignored.
    """

    thresholds: Thresholds = DEFAULT_THRESHOLDS
    serious_score: int = 2
    min_streak: int = 3

    reads = (*CLEANING_FIELDS, "is_suspicious")
    key = "trader_id"
    state_layout = {"streak_length": "int", "streak_alerts": "bigint"}
    alert_table = "escalations"
    alert_layout = {"trader_id": "string", "batch_id": "bigint", **state_layout}

    def prepare(self, records_df: DataFrame) -> DataFrame:
        columns = (
            "batch_id",
            "trader_id",
            "stock_symbol",
            "quantity",
            "price",
            "is_suspicious",
        )
        return filter_valid_trades(records_df).select(*columns)

    def _summarise(self, trades_df: DataFrame) -> DataFrame:
        serious_count = count_if(col("risk_score") >= self.serious_score)
        grouped = score_trades(trades_df, self.thresholds).groupBy(
            "trader_id", "batch_id"
        )
        return grouped.agg(
            (serious_count > 0).cast("int").alias("streak_length"),
            serious_count.alias("streak_alerts"),
        )

    def _advance(self, summaries_df: DataFrame, batch_window: WindowSpec) -> DataFrame:
        reset_count = count_if(col("streak_alerts") == 0).over(batch_window)
        streak_window = Window.partitionBy("trader_id", "resets").orderBy("batch_id")
        streak_totals = {
            name: F.sum(name).over(streak_window) for name in self.state_layout
        }
        return summaries_df.withColumn("resets", reset_count).withColumns(streak_totals)

    def _raise_alerts(self, trades_df: DataFrame, state_df: DataFrame) -> DataFrame:
        return state_df.where(col("streak_length") >= self.min_streak)


@dataclass
class LateTrades(_StatefulMonitor):
    """Flags trades more than `max_delay` behind their symbol's latest event time in previous batches."""

    max_delay: int = HOUR

    key = "stock_symbol"
    state_layout = {"latest_seen": "timestamp", "next_latest": "timestamp"}
    alert_table = "late_trades"
    alert_layout = {
        **_RECORD_ID_SCHEMA,
        **trade_fields("trade_id", "stock_symbol"),
        "trade_timestamp": "timestamp",
        "latest_seen": "timestamp",
    }

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return filter_timed_trades(filter_valid_trades(records_df)).select(
            *_RECORD_ID_SCHEMA, "trade_id", "stock_symbol", "trade_timestamp"
        )

    def _summarise(self, trades_df: DataFrame) -> DataFrame:
        return trades_df.groupBy("stock_symbol", "batch_id").agg(
            F.max("trade_timestamp").alias("next_latest")
        )

    def _advance(self, summaries_df: DataFrame, batch_window: WindowSpec) -> DataFrame:
        running_max_df = summaries_df.withColumn(
            "next_latest", F.max("next_latest").over(batch_window)
        )
        return running_max_df.withColumn(
            "latest_seen", lag("next_latest").over(batch_window)
        )

    def _raise_alerts(self, trades_df: DataFrame, state_df: DataFrame) -> DataFrame:
        joined_df = join_summary(
            trades_df, state_df, ["stock_symbol", "batch_id"], "inner"
        )
        return joined_df.where(
            f"unix_micros(latest_seen) - unix_micros(trade_timestamp) > {self.max_delay}"
        )
