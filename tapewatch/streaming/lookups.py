"""Monitors that retain about one state row per trade indefinitely, because lateness is unbounded.

That is too large for a state store, so state is kept in an append-only table. The table is partitioned
so that an epoch reads only the partitions its own rows map to, and writes only new rows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, window

from tapewatch.functions.times import DAY, time_bucket
from tapewatch.operators.cleaning import (
    CLEANING_FIELDS,
    filter_timed_trades,
    filter_valid_trades,
)
from tapewatch.operators.quality import TRADE_TERMS
from tapewatch.plans.joins import join_on_hash, filter_by_keys
from tapewatch.schema import BUY, SELL, trade_fields
from tapewatch.sources.epochs import Epoch, EpochTable, MergeOnReadTable
from tapewatch.sources.scratch import materialize
from tapewatch.sources.tables import cluster_for_write
from tapewatch.streaming.monitor import Monitor


def _lookup_prior_state(
    state_table: EpochTable, new_df: DataFrame, keys: list[str], epoch: Epoch
) -> DataFrame:
    """Return the state from earlier epochs for the keys in `new_df`, which must have one row per key."""
    [partition_col] = state_table.partition_by
    partition_values = [
        row[partition_col] for row in new_df.select(partition_col).distinct().collect()
    ]
    return filter_by_keys(
        state_table.read(before=epoch).where(col(partition_col).isin(partition_values)),
        new_df,
        keys,
    )


@dataclass
class FirstSeenTrades(Monitor):
    """Deduplicates trades by trade_id, keeping the first valid record by batch_id, then record_id.

    The output is hash-partitioned by trade_id into `buckets` partitions, and its trade_id column is
    the only state. The number of buckets must not change between runs.
    """

    buckets: int = 16

    reads = CLEANING_FIELDS

    def __post_init__(self) -> None:
        id_fields = {"trade_id": "string", "record_id": "bigint", "batch_id": "bigint"}
        schema = {**id_fields, **trade_fields(*TRADE_TERMS), "bucket": "int"}
        self._trades = EpochTable(
            self.spark, f"{self.folder}/first_seen_trades", schema, ["bucket"]
        )

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return filter_valid_trades(records_df)

    def store(self, batch_df: DataFrame, epoch: Epoch) -> None:
        # Use an aggregate so that duplicates are combined map-side, before the shuffle.
        deduped_df = batch_df.groupBy("trade_id").agg(
            F.min(struct("batch_id", "record_id", *TRADE_TERMS)).alias("first")
        )
        bucket_expr = f"pmod(xxhash64(trade_id), {self.buckets}) AS bucket"
        deduped_df = materialize(
            deduped_df.selectExpr("trade_id", "first.*", bucket_expr)
        )
        # An entire batch may be redelivered, so avoid broadcasting the previously seen IDs as well.
        seen_ids_df = (
            _lookup_prior_state(self._trades, deduped_df, ["trade_id"], epoch)
            .select("trade_id")
            .hint("merge")
        )
        unseen_df = join_on_hash(deduped_df, seen_ids_df, ["trade_id"], "left_anti")
        self._trades.append(cluster_for_write(unseen_df, "bucket"), epoch)

    def result(self) -> DataFrame:
        return self._trades.read().drop("bucket")


@dataclass
class TraderBursts(Monitor):
    """Tracks sliding windows in which a trader made at least `min_trades` trades, including late arrivals.

    Each epoch appends its partial counts, partitioned by day, and re-aggregates only the affected windows.
    """

    length: str = "60 seconds"
    slide: str = "30 seconds"
    min_trades: int = 10

    _WINDOW = {"trader_id": "string", "window_start": "timestamp"}
    _COUNTS = {
        "trade_count": "count(*)",
        "total_quantity": "sum(quantity)",
        "buy_count": f"count_if(order_type = '{BUY}')",
        "sell_count": f"count_if(order_type = '{SELL}')",
    }

    def __post_init__(self) -> None:
        schema = {**self._WINDOW, **dict.fromkeys(self._COUNTS, "bigint")}
        self._counts = EpochTable(
            self.spark, f"{self.folder}/memory", {**schema, "day": "bigint"}, ["day"]
        )
        self._bursts = MergeOnReadTable(
            self.spark, f"{self.folder}/trader_bursts", schema, list(self._WINDOW)
        )

    def prepare(self, records_df: DataFrame) -> DataFrame:
        window_start = window("trade_timestamp", self.length, self.slide)[
            "start"
        ].alias("window_start")
        return filter_timed_trades(filter_valid_trades(records_df)).select(
            "trader_id", window_start, "order_type", "quantity"
        )

    def store(self, batch_df: DataFrame, epoch: Epoch) -> None:
        counts_df = batch_df.groupBy(*self._WINDOW).agg(
            *[F.expr(expr).alias(name) for name, expr in self._COUNTS.items()]
        )
        clustered_df = cluster_for_write(
            counts_df.withColumn("day", time_bucket("unix_micros(window_start)", DAY)),
            "day",
        )
        new_df = self._counts.append(clustered_df, epoch)
        grouped = new_df.unionByName(
            _lookup_prior_state(self._counts, new_df, list(self._WINDOW), epoch)
        ).groupBy(*self._WINDOW)
        totals_df = grouped.agg(*[F.sum(name).alias(name) for name in self._COUNTS])
        self._bursts.revise(
            totals_df.where(col("trade_count") >= self.min_trades), epoch
        )

    def result(self) -> DataFrame:
        return self._bursts.read()
