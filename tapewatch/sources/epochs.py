"""Streaming sink tables with idempotent writes, so a retried micro-batch never duplicates rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc, lit

from tapewatch.plans.ranks import top_n_per_group
from tapewatch.schema import TableSchema
from tapewatch.sources.files import Folder
from tapewatch.sources.tables import empty_table, read_table, overwrite_table

_EPOCH_SCHEMA = {"stream_id": "string", "epoch": "bigint"}


@dataclass(frozen=True)
class Epoch:
    """Identifies a micro-batch. Spark reuses the same identifier when it retries after a failure.

    `stream_id` is tied to the checkpoint. A new checkpoint restarts at epoch 0 under a new id,
    so it cannot overwrite data written under the previous checkpoint.
    """

    stream_id: str
    number: int


class EpochTable:
    """An append-only table with one partition directory per epoch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: TableSchema,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.layout = schema
        self.partition_by = partition_by

    def append(self, df: DataFrame, epoch: Epoch) -> DataFrame:
        """Write an epoch's rows, overwriting any previous attempt, and read them back."""
        epoch_path = f"{self.path}/stream_id={epoch.stream_id}/epoch={epoch.number}"
        return overwrite_table(
            _cast_to_schema(df, self.layout), epoch_path, self.partition_by
        )

    def read(self, before: Epoch | None = None) -> DataFrame:
        """Read all rows, or only the same stream's epochs earlier than `before`. Empty if never written."""
        return self.read_with_epoch(before).drop(*_EPOCH_SCHEMA)

    def read_with_epoch(self, before: Epoch | None = None) -> DataFrame:
        schema = {**self.layout, **_EPOCH_SCHEMA}
        if (before and before.number == 0) or not Folder(
            self.spark, self.path
        ).exists():
            return empty_table(self.spark, schema)
        df = read_table(self.spark, self.path, schema)
        return (
            df.where(f"stream_id = '{before.stream_id}' AND epoch < {before.number}")
            if before
            else df
        )


class MergeOnReadTable:
    """A table that supports upserts and deletes by key.

    Changes are appended and merged on read, so an epoch writes only its changes, not the full table.
    `partition_by` must be a subset of `key` so that partitions can be pruned before the merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: TableSchema,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        self._changes = EpochTable(
            spark, path, {**schema, "is_withdrawn": "boolean"}, partition_by
        )
        self._key = key

    def revise(self, df: DataFrame, epoch: Epoch) -> None:
        """Upsert rows by key. A row with `is_withdrawn` set to true is a tombstone that deletes its key."""
        if "is_withdrawn" not in df.columns:
            df = df.withColumn("is_withdrawn", lit(False))
        self._changes.append(df, epoch)

    def read(self, before: Epoch | None = None) -> DataFrame:
        """Return the latest row per key, excluding deleted keys. Within an epoch, upserts override deletes."""
        newest_first = [desc("epoch"), asc("is_withdrawn")]
        latest_df = top_n_per_group(
            self._changes.read_with_epoch(before), self._key, newest_first, 1, "_age"
        )
        return latest_df.where("NOT is_withdrawn").drop(
            "_age", "is_withdrawn", *_EPOCH_SCHEMA
        )


class EpochState:
    """A small state table persisted between epochs.

    Writes alternate between two directories, so a retried epoch reads unmodified input and at most
    two copies are stored. Every epoch must write its state, even if nothing changed.
    """

    def __init__(self, spark: SparkSession, path: str, schema: TableSchema):
        self._spark = spark
        self._path = path
        self._layout = schema

    def received_by(self, epoch: Epoch) -> DataFrame:
        if epoch.number == 0:
            return empty_table(self._spark, self._layout)
        return read_table(
            self._spark, f"{self._path}/turn={(epoch.number - 1) % 2}", self._layout
        )

    def hand_on(self, df: DataFrame, epoch: Epoch) -> DataFrame:
        """Write the state at the end of an epoch and read it back."""
        return overwrite_table(
            _cast_to_schema(df, self._layout), f"{self._path}/turn={epoch.number % 2}"
        )


def _cast_to_schema(df: DataFrame, schema: TableSchema) -> DataFrame:
    return df.selectExpr(
        *[f"CAST({name} AS {sql_type}) AS {name}" for name, sql_type in schema.items()]
    )
