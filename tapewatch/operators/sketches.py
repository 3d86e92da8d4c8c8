"""Fixed-size sketches for queries whose exact computation would shuffle every trade."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from tapewatch.plans.joins import join_summary
from tapewatch.sources.scratch import materialize

# Each Bloom filter block is eight 64-bit words, and an id sets one bit per word. At 32 ids per block
# this costs two bytes per id and gives a false positive rate of about 0.1%.
_FILTER_WORDS = 8
_IDS_PER_BLOCK = 32

# The fraction of all pairs that `find_heavy_hitter_pairs` counts exactly is at most the inverse of this.
_COUNTERS_PER_HEAVY_PAIR = 64


def estimate_size_percentiles(
    trades: DataFrame, percents: Sequence[int] = (50, 95, 99), accuracy: int = 10_000
) -> DataFrame:
    """Estimate trade size percentiles per symbol, with a rank error of about 1 / `accuracy`."""
    estimates = percentile_approx(
        "quantity", [percent / 100 for percent in percents], accuracy
    )
    return trades.groupBy("stock_symbol").agg(
        count("*").alias("trade_count"),
        F.max("quantity").alias("max_quantity"),
        *[
            estimates[index].alias(f"p{percent}_quantity")
            for index, percent in enumerate(percents)
        ],
    )


def build_activity_sketches(trades: DataFrame, precision: int = 13) -> DataFrame:
    """Build HyperLogLog sketches of trader and trade ids per batch and symbol (at most 4 KB each)."""

    def build_sketch(column: str) -> Column:
        # Hash first: the sketch ignores empty strings, which are valid ids here.
        return hll_sketch_agg(xxhash64(column), precision)

    return trades.groupBy("batch_id", "stock_symbol").agg(
        count("*").alias("trade_count"),
        build_sketch("trader_id").alias("trader_sketch"),
        build_sketch("trade_id").alias("trade_id_sketch"),
    )


def estimate_active_traders(sketches: DataFrame) -> DataFrame:
    """Estimate distinct traders and trade ids per symbol. Filter `sketches` first to select a batch range."""
    return sketches.groupBy("stock_symbol").agg(
        F.sum("trade_count").alias("trade_count"),
        count("*").alias("batch_count"),
        hll_sketch_estimate(hll_union_agg("trader_sketch")).alias("approx_traders"),
        hll_sketch_estimate(hll_union_agg("trade_id_sketch")).alias("approx_trade_ids"),
    )


def find_heavy_hitter_pairs(trades: DataFrame, one_in: int = 1_000) -> DataFrame:
    """Return the (trader, symbol) pairs that account for at least 1 / `one_in` of all trades.

    The first pass hashes all pairs into a fixed number of counters. A heavy hitter's counter always
    reaches the threshold, so the second pass computes exact counts only for pairs in those counters.
    """
    counter_index = pmod(
        xxhash64("trader_id", "stock_symbol"), lit(one_in * _COUNTERS_PER_HEAVY_PAIR)
    )
    hashed = trades.withColumn("counter", counter_index)
    counters = materialize(hashed.groupBy("counter").count())
    total = counters.agg(F.sum("count")).scalar()
    # At most `one_in` counters can reach the threshold, which bounds the broadcast size.
    heavy_counters = counters.withColumn("total_trades", total).where(
        f"count * {one_in} >= total_trades"
    )
    return (
        hashed.join(broadcast(heavy_counters), "counter")
        .groupBy("trader_id", "stock_symbol")
        .agg(
            count("*").alias("approx_trades"),
            F.max("total_trades").alias("total_trades"),
        )
        .where(f"approx_trades * {one_in} >= total_trades")
    )


def build_trade_id_bloom_filter(stored_trades: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of trade ids, as a DataFrame with one row per block.

    The filter is built and probed in parallel and never has to fit on one machine. It is
    sized from an approximate distinct count of the ids, which takes one pass.
    """
    ids = stored_trades.where("trade_id IS NOT NULL")
    num_blocks = (
        ids.agg(approx_count_distinct("trade_id")).first()[0] // _IDS_PER_BLOCK + 1
    )
    return (
        ids.withColumn("blocks", lit(num_blocks).cast("bigint"))
        .groupBy("blocks", _bloom_block_index().alias("block"))
        .agg(
            *[
                expr(f"bit_or({_bloom_bit_sql(word)}) AS word_{word}")
                for word in range(_FILTER_WORDS)
            ]
        )
    )


def probe_bloom_filter(records: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return records whose trade id may be in the filter, with rare false positives and no false negatives."""
    num_blocks = bloom_filter.agg(F.max("blocks")).scalar()
    probes = (
        records.where("trade_id IS NOT NULL")
        .withColumn("blocks", num_blocks)
        .withColumn("block", _bloom_block_index())
    )
    all_bits_set = " AND ".join(
        f"word_{word} & {_bloom_bit_sql(word)} <> 0" for word in range(_FILTER_WORDS)
    )
    candidates = join_summary(
        probes, bloom_filter.drop("blocks"), ["block"], "inner"
    ).where(all_bits_set)
    return candidates.select(*records.columns)


def _bloom_block_index() -> Column:
    return pmod(xxhash64("trade_id"), "blocks")


def _bloom_bit_sql(word: int) -> str:
    """Return SQL for the id's bit mask in one word of its block, selected by six bits of a second hash."""
    return f"shiftleft(1L, int(shiftright(xxhash64(trade_id, 1), {6 * word}) & 63))"
