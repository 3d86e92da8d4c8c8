from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count_distinct, length, sort_array

from tapewatch.operators import sketches
from tapewatch.queries import summaries
from tapewatch.queries.common import read_valid_feed
from tapewatch.sources.inputs import read_feed, read_history
from tests.building import feed
from tests.comparing import values


def test_size_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    by_symbol = read_valid_feed(spark, data_dir).groupBy("stock_symbol")
    sizes_by_symbol = dict(
        by_symbol.agg(sort_array(collect_list("quantity"))).collect()
    )
    estimates = summaries.approx_size_percentiles(spark, data_dir).collect()
    assert len(estimates) == len(sizes_by_symbol)
    for symbol, count, max_size, *percentiles in estimates:
        sizes = sizes_by_symbol[symbol]
        assert (count, max_size) == (len(sizes), sizes[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            assert estimate in sizes
            assert bisect_left(sizes, estimate) <= (quantile + 0.001) * count + 1
            assert bisect_right(sizes, estimate) >= (quantile - 0.001) * count - 1


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    distinct_aggs = [
        count_distinct(column) for column in ("batch_id", "trader_id", "trade_id")
    ]
    exact = (
        read_valid_feed(spark, data_dir)
        .groupBy("stock_symbol")
        .agg(F.count("*"), *distinct_aggs)
        .collect()
    )
    expected = {
        row[0]: (
            *row[1:3],
            *[pytest.approx(count, rel=0.05, abs=2) for count in row[3:]],
        )
        for row in exact
    }
    assert {
        row[0]: row[1:]
        for row in summaries.approx_active_traders(spark, data_dir).collect()
    } == expected


def test_trader_estimate_includes_empty_id_and_deduplicates_across_batches(spark):
    trades = feed(spark, {"trader_id": ""}, {}, {"batch_id": 1})
    assert values(
        sketches.estimate_active_traders(sketches.build_activity_sketches(trades)),
        "approx_traders",
    ) == [2]


def test_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    id_exprs = [f"string(id) AS {column}" for column in ("trader_id", "trade_id")]
    trades = spark.range(300_000).selectExpr(
        "id % 3 AS batch_id", "'A' AS stock_symbol", *id_exprs
    )
    batch_sketches = sketches.build_activity_sketches(trades)
    assert batch_sketches.agg(F.max(length("trader_sketch"))).first()[0] < 9_000
    assert values(
        sketches.estimate_active_traders(batch_sketches), "approx_traders"
    ) == [pytest.approx(300_000, rel=0.05)]


def test_bloom_filter_has_no_false_negatives(spark, data_dir):
    stored_ids = set(values(read_history(spark, data_dir), "trade_id")) - {None}
    incoming = values(
        read_feed(spark, data_dir).where("trade_id IS NOT NULL"),
        "record_id",
        "trade_id",
    )
    matches = values(
        summaries.approx_seen_trade_ids(spark, data_dir), "record_id", "trade_id"
    )
    false_positives = {trade_id for _, trade_id in matches} - stored_ids
    positive_ids = stored_ids | false_positives
    assert matches == [record for record in incoming if record[1] in positive_ids]
    assert (
        len(false_positives)
        <= 0.01 * len({trade_id for _, trade_id in incoming} - stored_ids) + 5
    )


def test_bloom_filter_uses_about_two_bytes_per_id(spark):
    stored_ids, new_ids = (
        spark.range(start, start + 100_000).selectExpr("string(id) AS trade_id")
        for start in (0, 10**6)
    )
    bloom_filter = sketches.build_trade_id_bloom_filter(stored_ids)
    assert bloom_filter.count() * 64 < 2.5 * 100_000
    assert sketches.probe_bloom_filter(new_ids, bloom_filter).count() < 500


def test_heavy_hitter_threshold_is_inclusive(spark):
    trades = feed(spark, {}, {}, *[{"trader_id": str(index)} for index in range(18)])
    assert values(
        sketches.find_heavy_hitter_pairs(trades, one_in=10),
        "trader_id",
        "approx_trades",
    ) == [("ANNA", 2)]
