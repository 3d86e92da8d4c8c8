"""The warehouse directory that contains the fact tables, reports and streaming checkpoints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tapewatch.schema import CLEANED_TRADES, FLAGGED_TRADES, HISTORY, RAW_TRADES
from tapewatch.sources.catalog import create_or_replace_view, parquet_relation
from tapewatch.sources.epochs import EpochTable
from tapewatch.sources.files import Folder
from tapewatch.sources.snapshots import SnapshotTable
from tapewatch.sources.tables import (
    empty_table,
    overwrite_table,
    create_overwrite_writer,
)

# Imported trades have no batch_id, so they go in the partition that Spark uses for null values.
_IMPORTED_PARTITION_PATH = (
    "stream_id=imported/epoch=0/batch_id=__HIVE_DEFAULT_PARTITION__"
)


class Warehouse:
    """Named tables under one root directory, including the three fact tables that ingestion appends to.

    A job only overwrites its own tables, by name. Other data under the root is never modified.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.raw_trades = EpochTable(
            spark, self.path("raw_trades"), RAW_TRADES, ["batch_id"]
        )
        self.cleaned_trades = EpochTable(
            spark, self.path("cleaned_trades"), CLEANED_TRADES, ["batch_id"]
        )
        self.flagged_trades = EpochTable(
            spark, self.path("flagged_trades"), FLAGGED_TRADES, ["batch_id"]
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def fact_tables(self) -> dict[str, DataFrame]:
        """Return a DataFrame for each fact table, keyed by table name."""
        return {
            "raw_trades": self.raw_trades.read(),
            "cleaned_trades": self.cleaned_trades.read(),
            "flagged_trades": self.flagged_trades.read(),
        }

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the whole table and read it back."""
        return overwrite_table(df, self.path(name), partition_by)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new snapshot of a report, point the catalog view `name` at it, and read it back.

        Readers see the previous version until the new one is committed.
        """
        snapshot_df = self.published(name).replace(df)
        self._declare(name)
        return snapshot_df

    def published(self, name: str) -> SnapshotTable:
        """Return the table backing a published report, for readers without access to the catalog."""
        return SnapshotTable(self.spark, self.path(name))

    def declare_published(self) -> None:
        """Register a view for every published report, for example to populate a new catalog."""
        for name in Folder(self.spark, self.root).names():
            if name.isidentifier() and self.published(name).exists():
                self._declare(name)

    def import_history(self, history_df: DataFrame) -> None:
        """Import historical trades into raw_trades, overwriting any previous import."""
        create_overwrite_writer(history_df.select(*HISTORY)).parquet(
            f"{self.raw_trades.path}/{_IMPORTED_PARTITION_PATH}"
        )

    def open_raw_trades(self) -> str:
        """Return the path of raw_trades, creating an empty table if it does not exist."""
        if not Folder(self.spark, self.raw_trades.path).exists():
            self.import_history(empty_table(self.spark, HISTORY))
        return self.raw_trades.path

    def _declare(self, name: str) -> None:
        create_or_replace_view(
            self.spark,
            name,
            f"SELECT * FROM {parquet_relation(self.published(name).location())}",
        )
