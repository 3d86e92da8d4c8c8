"""Monitors for event-time patterns that an arbitrarily late trade can complete or invalidate.

With unbounded lateness, state can never be evicted. A stream-stream join would keep every trade in
the state store, with all trades for a hot key in one partition. These monitors instead keep state in
tables partitioned by trade day. Each epoch reads only the days affected by its own trades, and runs
the same skew-safe operators as the batch jobs.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, explode, greatest, lit

from tapewatch.functions.times import DAY, HOUR, MINUTE, buckets_covering, time_bucket
from tapewatch.operators.cleaning import filter_timed_trades, filter_valid_trades
from tapewatch.operators.quality import TRADE_TERMS
from tapewatch.operators.spoofing import (
    DEFAULT_PATTERN,
    TRADER_SYMBOL_KEYS,
    SpoofPattern,
    to_spoof_sequences,
    mark_spoofs,
)
from tapewatch.operators.wash import WASH_JOIN_KEYS, WASH_WINDOW, join_wash_legs
from tapewatch.plans.joins import join_summary
from tapewatch.plans.sessions import merge_intervals
from tapewatch.schema import trade_fields
from tapewatch.sources.epochs import Epoch, EpochTable, MergeOnReadTable
from tapewatch.sources.scratch import cached, materialize
from tapewatch.sources.tables import cluster_for_write
from tapewatch.streaming.monitor import Monitor

_TRADE_STATE_SCHEMA = {
    "record_id": "bigint",
    "batch_id": "bigint",
    **trade_fields("trade_id", *TRADE_TERMS),
    "trade_micros": "bigint",
}


def _get_nearby_periods(
    trades_df: DataFrame, margin_micros: int, bucket_width: int, *keys: str
) -> DataFrame:
    """Return the distinct time buckets (`period`) within `margin_micros` of a trade, for each key."""
    periods = buckets_covering(
        f"trade_micros - {margin_micros}",
        f"trade_micros + {margin_micros}",
        bucket_width,
    )
    return trades_df.select(*keys, explode(periods).alias("period")).distinct()


def _get_affected_days(
    trades_df: DataFrame, margin_micros: int, epoch: Epoch
) -> list[int]:
    """Return the stored day numbers that these trades can affect, for partition pruning."""
    if epoch.number == 0:
        return []
    return [
        row.period
        for row in _get_nearby_periods(trades_df, margin_micros, DAY).collect()
    ]


class _TradeStateStore:
    """Stores every trade a monitor has processed, partitioned by trade day."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = EpochTable(
            spark, path, {**_TRADE_STATE_SCHEMA, "day": "bigint"}, ["day"]
        )

    def add(self, trades_df: DataFrame, epoch: Epoch) -> DataFrame:
        clustered_df = cluster_for_write(
            trades_df.withColumn("day", time_bucket("trade_micros", DAY)), "day"
        )
        return self._table.append(clustered_df, epoch)

    def around(
        self, trades_df: DataFrame, margin_micros: int, epoch: Epoch
    ) -> DataFrame:
        """Return earlier epochs' trades with the same trader and symbol, in hourly buckets within `margin_micros`.

        A single late trade triggers a read of a whole day partition. Only the hours on stored days are
        joined. These are usually few enough to broadcast, so old partitions are scanned once without a shuffle.
        """
        affected_days = _get_affected_days(trades_df, margin_micros, epoch)
        prior_df = self._table.read(before=epoch).where(col("day").isin(affected_days))
        if not affected_days:
            return prior_df
        hours_df = _get_nearby_periods(
            trades_df, margin_micros, HOUR, *TRADER_SYMBOL_KEYS
        )
        hours_df = hours_df.withColumn("day", time_bucket("period", DAY // HOUR))
        lookup_keys_df = hours_df.join(
            prior_df.select("day").distinct(), "day", "left_semi"
        ).drop("day")
        bucketed_df = prior_df.withColumn("period", time_bucket("trade_micros", HOUR))
        return materialize(
            join_summary(
                bucketed_df,
                lookup_keys_df,
                [*TRADER_SYMBOL_KEYS, "period"],
                "left_semi",
            ).drop("period")
        )


@dataclass
class WashPairs(Monitor):
    """Emits each wash pair once, as soon as its second leg arrives."""

    within: int = WASH_WINDOW

    def __post_init__(self) -> None:
        id_fields = {"buy_record_id": "bigint", "sell_record_id": "bigint"}
        schema = {
            **id_fields,
            **trade_fields(*WASH_JOIN_KEYS),
            "detected_batch_id": "bigint",
        }
        self._pairs = EpochTable(self.spark, f"{self.folder}/wash_alerts", schema)
        self._memory = _TradeStateStore(self.spark, f"{self.folder}/memory")

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return filter_timed_trades(filter_valid_trades(records_df)).select(
            *_TRADE_STATE_SCHEMA
        )

    def store(self, batch_df: DataFrame, epoch: Epoch) -> None:
        new_df = self._memory.add(batch_df, epoch)
        prior_df = self._memory.around(new_df, self.within, epoch)
        new_buy_pairs_df = join_wash_legs(new_df, prior_df.union(new_df), self.within)
        prior_buy_pairs_df = join_wash_legs(prior_df, new_df, self.within)
        detected_batch_id = greatest("buy_batch_id", "sell_batch_id")
        self._pairs.append(
            new_buy_pairs_df.union(prior_buy_pairs_df).withColumn(
                "detected_batch_id", detected_batch_id
            ),
            epoch,
        )

    def result(self) -> DataFrame:
        return self._pairs.read()


@dataclass
class SpoofSequences(Monitor):
    """Maintains spoof sequence alerts, retracting an alert if a late trade falls inside its sequence."""

    pattern: SpoofPattern = DEFAULT_PATTERN

    def __post_init__(self) -> None:
        schema = {
            "large_record_id": "bigint",
            "small_record_id": "bigint",
            **trade_fields(*TRADER_SYMBOL_KEYS),
            "large_quantity": "int",
            "small_quantity": "int",
            "gap_micros": "bigint",
        }
        self._sequences = MergeOnReadTable(
            self.spark, f"{self.folder}/spoof_alerts", schema, ["large_record_id"]
        )
        self._memory = _TradeStateStore(self.spark, f"{self.folder}/memory")

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return filter_timed_trades(filter_valid_trades(records_df)).select(
            *_TRADE_STATE_SCHEMA
        )

    def store(self, batch_df: DataFrame, epoch: Epoch) -> None:
        max_gap = self.pattern.within
        new_df = self._memory.add(batch_df, epoch)
        prior_df = self._memory.around(new_df, max_gap, epoch)
        trades_df = new_df.withColumn("is_new", lit(True)).unionByName(
            prior_df.withColumn("is_new", lit(False))
        )
        # Only these orders can be reclassified, and only for these are all the relevant subsequent trades loaded.
        affected_df = mark_spoofs(
            trades_df, self.pattern, next_columns=["is_new"]
        ).where(
            f"""quantity >= {self.pattern.large_quantity}
            AND (is_new OR next.is_new) AND next.trade_micros - trade_micros <= {max_gap}"""
        )
        self._sequences.revise(
            to_spoof_sequences(affected_df, "NOT is_spoof AS is_withdrawn"), epoch
        )

    def result(self) -> DataFrame:
        return self._sequences.read()


@dataclass
class TraderSessions(Monitor):
    """Sessionizes each trader's activity. A late trade may extend a session or merge two sessions."""

    max_gap: int = 10 * MINUTE

    reads = (*Monitor.reads, "is_suspicious")
    _MEASURES = {
        "trade_count": F.sum,
        "total_quantity": F.sum,
        "max_quantity": F.max,
        "suspicious_count": F.sum,
    }

    def __post_init__(self) -> None:
        day_cols = ["first_day", "last_day"]
        numeric_fields = dict.fromkeys(
            ["first_micros", "last_micros", *self._MEASURES, *day_cols], "bigint"
        )
        schema = {"trader_id": "string", **numeric_fields, "max_quantity": "int"}
        keys = ["trader_id", "first_micros", *day_cols]
        self._sessions = MergeOnReadTable(
            self.spark, f"{self.folder}/trader_sessions", schema, keys, day_cols
        )

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return filter_timed_trades(filter_valid_trades(records_df)).select(
            "trader_id", "trade_micros", "quantity", "is_suspicious"
        )

    def store(self, batch_df: DataFrame, epoch: Epoch) -> None:
        day_cols = {
            f"{bound}_day": time_bucket(f"{bound}_micros", DAY)
            for bound in ("first", "last")
        }
        with cached(batch_df):
            self._sessions.revise(
                cluster_for_write(
                    self._changes(batch_df, epoch).withColumns(day_cols), "first_day"
                ),
                epoch,
            )

    def result(self) -> DataFrame:
        return self._sessions.read().selectExpr(
            "trader_id",
            "timestamp_micros(first_micros) AS session_start",
            "timestamp_micros(last_micros) AS session_end",
            *self._MEASURES,
        )

    def _changes(self, trades_df: DataFrame, epoch: Epoch) -> DataFrame:
        """Merge the trades with nearby stored sessions, and return the new sessions plus retractions of the old."""
        intervals_df = trades_df.selectExpr(
            "trader_id",
            "trade_micros AS first_micros",
            "trade_micros AS last_micros",
            "1L AS trade_count",
            "quantity AS total_quantity",
            "quantity AS max_quantity",
            "int(is_suspicious IS TRUE) AS suspicious_count",
        )
        prior_sessions_df = (
            self._sessions_near(trades_df, epoch)
            .select(*intervals_df.columns)
            .distinct()
        )
        merged_df = merge_intervals(
            intervals_df.union(prior_sessions_df),
            ["trader_id"],
            self.max_gap,
            self._MEASURES,
        )
        return merged_df.withColumn("is_withdrawn", lit(False)).unionByName(
            prior_sessions_df.withColumn("is_withdrawn", lit(True))
        )

    def _sessions_near(self, trades_df: DataFrame, epoch: Epoch) -> DataFrame:
        """Return the stored sessions the trades may merge into, with one row per matching hourly bucket."""
        affected_days = lit(_get_affected_days(trades_df, self.max_gap, epoch)).cast(
            "array<bigint>"
        )
        overlaps_affected_day = exists(
            affected_days, lambda day: day.between(col("first_day"), col("last_day"))
        )
        hour_buckets = explode(buckets_covering("first_micros", "last_micros", HOUR))
        sessions_df = (
            self._sessions.read(before=epoch)
            .where(overlaps_affected_day)
            .withColumn("period", hour_buckets)
        )
        affected_hours_df = _get_nearby_periods(
            trades_df, self.max_gap, HOUR, "trader_id"
        )
        return join_summary(
            sessions_df, affected_hours_df, ["trader_id", "period"], "left_semi"
        )
