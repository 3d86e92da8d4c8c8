"""Versioned tables with atomic commits, so a failed write never affects readers.

A version becomes visible only once its commit marker exists, and the marker is written last. No file
is renamed, so this also works on object stores. Concurrent writers are not supported.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tapewatch.plans.joins import join_summary
from tapewatch.sources.files import Folder
from tapewatch.sources.tables import (
    empty_table,
    read_table,
    overwrite_table,
    create_overwrite_writer,
)
from tapewatch.time_limits import check_deadline

_BATCH_ID_SCHEMA = {"batch_id": "bigint"}


class _VersionRing:
    """A ring buffer of table versions that reuses a fixed number of slots to bound storage."""

    def __init__(self, spark: SparkSession, path: str, slots: int, markers: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._markers = self._folder / markers
        self._slots = slots

    def exists(self) -> bool:
        return self._count() > 0

    def _count(self) -> int:
        return max(self._markers.numbered("version"), default=-1) + 1

    def _current(self) -> int:
        if not (count := self._count()):
            raise FileNotFoundError(f"{self._folder.path} has no complete version")
        return count - 1

    def _slot(self, version: int) -> str:
        return f"{self._folder.path}/slot={version % self._slots}"

    def _commit(self, version: int) -> None:
        check_deadline()
        (self._markers / f"version={version}").create()


class SnapshotTable(_VersionRing):
    """A double-buffered, full-refresh table. The previous version stays readable until the next refresh."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, slots=2, markers="_published")

    def replace(self, df: DataFrame) -> DataFrame:
        """Commit `df` as the next version and read it back."""
        version = self._count()
        snapshot_df = overwrite_table(df, self._slot(version))
        self._commit(version)
        return snapshot_df

    def location(self) -> str:
        """Return the Parquet directory of the current version."""
        return self._slot(self._current())

    def read(self) -> DataFrame:
        return self._spark.read.parquet(self.location())


class UpsertTable(_VersionRing):
    """A table with one row per `key`, into which each batch is merged exactly once.

    `combine_fn` reduces rows with the table's schema to one per key, and must be commutative and
    associative. A merge writes only a delta with the combined rows of its batches, and reads apply the
    deltas to the base. Every `compact_every` versions, the deltas are compacted into a new base.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        combine_fn: Callable[[DataFrame], DataFrame],
        compact_every: int = 8,
    ):
        super().__init__(spark, path, slots=2 * compact_every, markers="_merged")
        self._key = key
        self._combine = combine_fn
        self._compact_every = compact_every

    def create(self, df: DataFrame) -> None:
        """Initialize the table from `df`, which must have one row per key. No-op if the table exists."""
        if not self.exists():
            self._write(0, df, empty_table(self._spark, _BATCH_ID_SCHEMA))

    def read(self) -> DataFrame:
        """Read the latest committed version. Only keys present in the deltas are combined."""
        version = self._current()
        base_version = version - version % self._compact_every
        base_df = self._layers(range(base_version, base_version + 1))
        if version == base_version:
            return base_df
        deltas_df = self._layers(range(base_version + 1, version + 1))
        joined_df = join_summary(
            base_df,
            deltas_df.selectExpr(*self._key, "true AS _touched").distinct(),
            self._key,
        )
        matched_df, unmatched_df = (
            joined_df.where(f"_touched IS {flag}").drop("_touched")
            for flag in ("TRUE", "NULL")
        )
        return self._combine(matched_df.unionByName(deltas_df)).unionByName(
            unmatched_df
        )

    def merge(
        self, source_df: DataFrame, transform_fn: Callable[[DataFrame], DataFrame]
    ) -> bool:
        """Apply `transform_fn` to unmerged batches and upsert the result. Return whether there were any."""
        version = self._current() + 1
        merged_batches_df = read_table(
            self._spark, f"{self._slot(version - 1)}/batches", _BATCH_ID_SCHEMA
        )
        pending_df = source_df.join(merged_batches_df, "batch_id", "left_anti")
        if pending_df.isEmpty():
            return False
        df = transform_fn(pending_df)
        if version % self._compact_every == 0:
            df = self._layers(
                range(version - self._compact_every, version)
            ).unionByName(df)
        self._write(
            version,
            self._combine(df),
            merged_batches_df.union(pending_df.select("batch_id")).distinct(),
        )
        return True

    def _layers(self, versions: range) -> DataFrame:
        return self._spark.read.parquet(
            *[f"{self._slot(version)}/rows" for version in versions]
        )

    def _write(self, version: int, df: DataFrame, batch_ids_df: DataFrame) -> None:
        create_overwrite_writer(df).parquet(f"{self._slot(version)}/rows")
        create_overwrite_writer(batch_ids_df).parquet(f"{self._slot(version)}/batches")
        self._commit(version)
