from types import SimpleNamespace

import pytest

from tapewatch.sources.files import Folder
from tapewatch.sources.scratch import (
    cached,
    materialize,
    release,
    scratch_scope,
    get_shared_folder,
    shared_path,
)
from tests.comparing import get_physical_plan, values


def test_materialize_writes_to_shared_checkpoint_folder(spark):
    materialized = materialize(spark.range(3))
    assert values(materialized, "id") == [0, 1, 2]
    assert "Range" not in get_physical_plan(materialized)
    assert {
        get_shared_folder(spark).overlaps(Folder(spark, file))
        for file in materialized.inputFiles()
    } == {True}


def test_local_session_gets_stable_default_shared_path_without_changing_conf():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert shared_path(session) == shared_path(session)
    assert not session.conf


def test_only_superseded_or_released_scratch_tables_are_deleted(spark, tmp_path):
    def exists_on_disk(df) -> bool:
        return Folder(spark, df.inputFiles()[0]).exists()

    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    first_df = materialize(source_df, superseding=source_df)
    second_df = materialize(first_df, superseding=first_df)
    with scratch_scope():
        scoped_df = materialize(second_df)
    release(source_df, second_df.select("id"))
    assert [
        exists_on_disk(df) for df in (source_df, first_df, second_df, scoped_df)
    ] == [True, False, True, False]


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_cached_unpersists_on_error(spark):
    df = spark.range(3)
    with pytest.raises(OSError), cached(df):
        assert df.storageLevel.useDisk
        raise OSError
    assert not df.storageLevel.useDisk


def test_temporary_folder_cleanup_preserves_siblings(spark, tmp_path):
    root = Folder(spark, str(tmp_path))
    (root / "work").create()
    with root.temporary_child("work") as temp_folder:
        (temp_folder / "inside").create()
    assert root.names() == ["work"]


def test_move_raises_if_target_exists(spark, tmp_path):
    source, target = (Folder(spark, str(tmp_path / name)) for name in ("one", "other"))
    source.create()
    target.create()
    with pytest.raises(OSError, match="cannot move"):
        source.move_to(target)
