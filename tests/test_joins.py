import re
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import count, expr, spark_partition_id

from tapewatch.plans import joins
from tapewatch.sources.scratch import shared_path
from tests.comparing import assert_same_rows, get_physical_plan, values

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame with two hot keys (one of them null) and several low-frequency keys."""
    return spark.range(300).selectExpr(
        "id AS record_id", "decode(id % 3, 0, NULL, 1, -1, id % 50) AS key"
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcast", "salted"])
def test_join_summary_matches_window_despite_hash_collisions(
    rows, tiny_slices, settings, monkeypatch, threshold
):
    settings({BROADCAST_THRESHOLD_KEY: threshold})
    monkeypatch.setattr(joins, "_hash", lambda keys: f"xxhash64({keys[0]}) % 2")
    joined_df = joins.join_summary(rows, rows.groupBy("key").count(), ["key"])
    assert_same_rows(
        joined_df, rows.withColumn("count", count("*").over(Window.partitionBy("key")))
    )


def test_salted_join_matches_int_and_bigint_keys(spark, rows, large_table_plans):
    assert (
        joins.join_summary(
            rows, spark.sql("SELECT -1 AS key"), ["key"], "left_semi"
        ).count()
        == 100
    )


def test_summary_of_large_table_is_broadcast_only_within_row_limit(spark, monkeypatch):
    df = spark.range(5_000_000).selectExpr("id % 10 AS key")
    plan = get_physical_plan(joins.join_summary(df, df.groupBy("key").count(), ["key"]))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan

    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 9)
    assert "Broadcast" not in get_physical_plan(
        joins.join_summary(df, df.groupBy("key").count(), ["key"])
    )


@pytest.mark.parametrize("words", [1, 1_024], ids=["full filter", "sparse filter"])
def test_filter_by_keys_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = spark.range(4_000).selectExpr("id AS record_id", "nullif(id % 2000, 0) AS key")
    keys_df = spark.range(0, 3_000, 2).selectExpr("int(nullif(id, 0)) AS key")
    assert_same_rows(
        joins.filter_by_keys(df, keys_df.union(keys_df), ["key"]),
        df.where("record_id % 2 = 0"),
    )


def test_filter_by_keys_broadcasts_fixed_size_filter_to_reduce_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 64)
    df = joins.filter_by_keys(spark.range(50_000), spark.range(0, 50_000, 100), ["id"])
    assert len(df.collect()) == 500

    def get_row_counts(stage: str) -> list[float]:
        return list(
            map(
                float,
                re.findall(
                    rf"{stage}QueryStage .*rowCount=([\d.E+]+)", get_physical_plan(df)
                ),
            )
        )

    assert get_row_counts("Broadcast") == [64]
    assert max(get_row_counts("Shuffle")) < 5_000


def test_many_to_many_join_distributes_hot_keys_without_duplicates(
    rows, tiny_slices, settings
):
    settings({BROADCAST_THRESHOLD_KEY: "-1", "spark.sql.adaptive.enabled": "false"})
    right_df = rows.toDF("other_id", "key")
    pairs = joins.join_many_to_many(rows, right_df, ["key"])
    expected = rows.join(
        right_df.withColumnRenamed("key", "same"), expr("key <=> same")
    ).drop("same")
    assert_same_rows(pairs, expected)
    hot_key_pairs = pairs.withColumn("task", spark_partition_id()).where("key = -1")
    assert values(hot_key_pairs.select("task").distinct(), "task") == [0, 1, 2, 3]


def test_high_fanout_join_distributes_all_pairs_across_partitions(spark, settings):
    settings({"spark.sql.shuffle.partitions": "32"})
    sellers, buyers = (
        spark.range(2_000).selectExpr("'lot' AS key", f"id AS {role}")
        for role in ("seller", "buyer")
    )
    pairs = joins.join_high_fanout(sellers, buyers, ["key"])
    task_stats = pairs.groupBy(spark_partition_id()).agg(
        expr("count(*) AS n"), expr("sum(seller * buyer) AS s")
    )
    counts, sums = zip(*values(task_stats, "n", "s"))
    assert (sum(counts), sum(sums)) == (2_000**2, sum(range(2_000)) ** 2)
    assert max(counts) < sum(counts) / 8


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_cluster_without_checkpoint_dir_raises_at_any_broadcast_threshold(
    rows, settings, monkeypatch, threshold
):
    settings({BROADCAST_THRESHOLD_KEY: threshold})
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    monkeypatch.setattr(joins, "shared_path", lambda _: shared_path(fake_spark))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        joins.join_summary(rows, rows.groupBy("key").count(), ["key"])
