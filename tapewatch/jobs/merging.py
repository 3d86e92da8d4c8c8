"""Tables maintained incrementally by upserting new batches instead of rebuilding from the full history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from tapewatch.operators.reports import (
    TRADER_DESK_KEYS,
    features_from_totals,
    merge_totals,
    trader_totals,
)
from tapewatch.sources.snapshots import UpsertTable
from tapewatch.sources.warehouse import Warehouse

_LEDGER_VALUE_COLUMNS = ("trader_id", "stock_symbol", "quantity", "price")
_LEDGER_LINEAGE_COLUMNS = ("last_batch_id", "last_record_id")
# Historical rows have a null batch ID, which sorts before all other batch IDs.
_ARRIVAL_ORDER = (*_LEDGER_LINEAGE_COLUMNS, *_LEDGER_VALUE_COLUMNS)


class TradeLedger:
    """The latest record per trade ID, so that redeliveries and corrections are not double-counted."""

    def __init__(self, warehouse: Warehouse):
        self._table = UpsertTable(
            warehouse.spark,
            warehouse.path("trade_ledger"),
            ["trade_id"],
            _deduplicate_by_precedence,
        )

    def start_from(self, history: DataFrame) -> None:
        """Initialize the ledger with the latest version of each valid trade. No-op if already initialized."""
        null_lineage = {
            name: lit(None).cast("bigint") for name in _LEDGER_LINEAGE_COLUMNS
        }
        entries = history.withColumns({**null_lineage, "times_seen": lit(1)})
        precedence = (
            "ingestion_timestamp",
            "quantity",
            "price",
            "trader_id",
            "stock_symbol",
            *_LEDGER_LINEAGE_COLUMNS,
        )
        self._table.create(_deduplicate_by_precedence(entries, precedence))

    def merge(self, incoming_df: DataFrame) -> bool:
        """Upsert valid trades, keeping the latest by batch ID, then record ID. Returns whether any batch was new."""
        lineage_exprs = (
            "batch_id AS last_batch_id",
            "record_id AS last_record_id",
            "1L AS times_seen",
        )
        return self._table.merge(
            incoming_df,
            lambda df: df.selectExpr(
                "trade_id", *_LEDGER_VALUE_COLUMNS, *lineage_exprs
            ),
        )

    def read(self) -> DataFrame:
        return self._table.read()


class TraderFeatureStore:
    """Trader features, stored as mergeable aggregates to avoid rescanning historical trades."""

    def __init__(self, warehouse: Warehouse):
        self._table = UpsertTable(
            warehouse.spark,
            warehouse.path("trader_totals"),
            TRADER_DESK_KEYS,
            merge_totals,
        )

    def start_from(self, staged_df: DataFrame) -> None:
        """Initialize the store with totals from the staged history. No-op if already initialized."""
        self._table.create(trader_totals(staged_df))

    def merge(self, incoming_df: DataFrame) -> bool:
        """Merge cleaned trades into the totals. Returns whether any batch was new."""
        return self._table.merge(incoming_df, trader_totals)

    def read(self) -> DataFrame:
        return features_from_totals(self._table.read())


def _deduplicate_by_precedence(
    entries: DataFrame, precedence: tuple[str, ...] = _ARRIVAL_ORDER
) -> DataFrame:
    """Keep the highest-precedence row per trade ID. Unlike a window, aggregation deduplicates before the shuffle."""
    latest_df = entries.groupBy("trade_id").agg(
        F.max(struct(*precedence)).alias("winner"),
        F.sum("times_seen").alias("times_seen"),
    )
    output_cols = [
        f"winner.{name}" for name in (*_LEDGER_VALUE_COLUMNS, *_LEDGER_LINEAGE_COLUMNS)
    ]
    return latest_df.select("trade_id", *output_cols, "times_seen")
