"""Tests that skew-safe plans return the same results as a plain window partitioned by key."""

from bisect import bisect_right
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, first, last, lit, xxhash64

from tapewatch.plans.recurrences import with_bounded_counter
from tapewatch.plans.slicing import SLICE, with_slices
from tapewatch.plans.timeline import Nearest, Sum, Timeline
from tests.building import table
from tests.comparing import assert_same_rows, get_physical_plan, values

KEYS, ORDER = ["key"], ["time", "id"]


def build_reference_window():
    return Window.partitionBy(*KEYS).orderBy(*ORDER)


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data with two hot keys (one null), many cold keys, many tied times and mostly null amounts."""
    rng = Random(4)
    schema = {
        "key": "string",
        "time": "bigint",
        "id": "bigint",
        "amount": "int",
        "floor": "int",
        "ceiling": "int",
    }
    records = [
        {
            "key": rng.choice(["hot", "hot", None, f"cold {rng.randrange(60)}"]),
            "time": rng.choice([0, rng.randrange(-20, 20)]),
            "id": row_id,
            "amount": rng.randrange(100) if rng.random() < 0.1 else None,
            "floor": rng.choice([0] * 20 + [15]),
            "ceiling": rng.choice([1_000] * 20 + [15]),
        }
        for row_id in range(500)
    ]
    return table(spark, schema, records)


def test_running_sums_and_nearest_values_match_plain_window(rows, tiny_slices):
    timeline = Timeline.of(rows, KEYS, ORDER)
    assert timeline.has_hot_keys
    sums = {
        f"sum_{direction}": Sum("amount", direction)
        for direction in ("before", "after", "all")
    }
    scanned = timeline.scan(
        **sums, last=Nearest("amount", "before"), next=Nearest("amount", "after")
    )

    preceding = build_reference_window().rowsBetween(Window.unboundedPreceding, -1)
    following = build_reference_window().rowsBetween(1, Window.unboundedFollowing)
    frames = {
        "sum_before": preceding,
        "sum_after": following,
        "sum_all": Window.partitionBy(*KEYS),
    }
    expected = {
        name: coalesce(F.sum("amount").over(frame), lit(0))
        for name, frame in frames.items()
    }
    expected |= {
        "last": last("amount", True).over(preceding),
        "next": first("amount", True).over(following),
    }
    assert_same_rows(scanned.rows, rows.withColumns(expected))


def test_neighbour_window_spans_multiple_small_slices(rows, tiny_slices):
    def collect_neighbour_ids(window):
        return {"ids": collect_list("id").over(window.rowsBetween(-12, 7))}

    timeline = Timeline.of(rows, KEYS, ORDER).neighbours(
        collect_neighbour_ids, before=12, after=7
    )
    assert_same_rows(
        timeline.rows, rows.withColumns(collect_neighbour_ids(build_reference_window()))
    )


def test_bounded_counter_preserves_state_across_slices_and_arrow_batches(
    rows, tiny_slices, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    counters, expected = {}, {}
    for row in rows.orderBy(*ORDER).collect():
        expected[row.id] = counters.get(row.key, 0)
        counters[row.key] = min(max(expected[row.id] + 1, row.floor), row.ceiling)
    actual = with_bounded_counter(
        Timeline.of(rows, KEYS, ORDER), "floor", "ceiling", "counter"
    )
    assert dict(values(actual, "id", "counter")) == expected


def test_plan_uses_plain_window_without_hot_keys(rows):
    plan = get_physical_plan(
        Timeline.of(rows, KEYS, ORDER).scan(total=Sum("amount", "before")).rows
    )
    assert "Window" in plan
    assert "Join" not in plan


def test_skewed_duplicates_are_distributed_across_slices(spark, settings):
    settings({"spark.sql.shuffle.partitions": "50"})
    total_rows = 1_500_000
    skewed_df = spark.range(total_rows).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "0 AS time", "id"
    )
    timeline = Timeline.of(skewed_df, KEYS, ORDER)
    max_slice_size = (
        timeline.sliced.groupBy(*timeline.partition)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_size < total_rows / 50


def test_slice_lookup_handles_boundary_count_of_largest_sample(spark):
    df = spark.range(0, 100_000, 97).selectExpr("'hot' AS key", "0 AS time", "id")
    key_hash = df.select(xxhash64(lit(0), "key")).first()[0]
    boundaries = range(0, 3 * 2**15, 3)
    sliced = with_slices(
        df, KEYS, ORDER, [(key_hash, 0, boundary) for boundary in boundaries]
    ).where(f"{SLICE} >= 0")
    assert values(sliced, "id", SLICE) == [
        (n, bisect_right(boundaries, n)) for n in range(0, 100_000, 97)
    ]
