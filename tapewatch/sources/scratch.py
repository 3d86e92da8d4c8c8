"""Scratch space on shared storage that all executors can access and that survives executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tapewatch.sources.files import Folder, OwnFolder

# Maps each DataFrame returned by `materialize` to its backing directory.
_SCRATCH_TABLES: WeakKeyDictionary[DataFrame, OwnFolder] = WeakKeyDictionary()
_scope: ContextVar[list[DataFrame]] = ContextVar("scratch_scope")


def shared_path(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_fallback_dir()


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return `shared_path` as a `Folder`."""
    return Folder(spark, shared_path(spark))


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory under `shared_path` that is deleted when the application exits."""
    return get_shared_folder(spark).session_child(f"tapewatch-{label}").path


def materialize(rows: DataFrame, superseding: DataFrame | None = None) -> DataFrame:
    """Write `rows` to a scratch table and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate
    size statistics, so later joins broadcast the result only if it really is small. The `superseding`
    table, such as the previous iteration of a loop, is released once the write completes.
    """
    spark = rows.sparkSession
    scratch_dir = get_shared_folder(spark).session_child("tapewatch-step")
    rows.write.mode("append").parquet(scratch_dir.path)
    materialized_df = spark.read.schema(rows.schema).parquet(scratch_dir.path)
    _SCRATCH_TABLES[materialized_df] = scratch_dir
    _scope.get([]).append(materialized_df)
    if superseding is not None:
        release(superseding)
    return materialized_df


def is_materialized(rows: DataFrame) -> bool:
    """Return whether `rows` came directly from `materialize` and has not been released."""
    return rows in _SCRATCH_TABLES


def release(*dfs: DataFrame) -> None:
    """Delete the scratch tables in `dfs`, which must not be read again. Other DataFrames are ignored."""
    for df in filter(is_materialized, dfs):
        _SCRATCH_TABLES.pop(df).remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, release every scratch table that this thread created within the context."""
    scoped_dfs: list[DataFrame] = []
    token = _scope.set(scoped_dfs)
    try:
        yield
    finally:
        _scope.reset(token)
        release(*scoped_dfs)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@cache
def _get_local_fallback_dir() -> str:
    return tempfile.mkdtemp(prefix="tapewatch-")
