"""Detect accounts trading in lockstep: the same symbols in the same minutes, regardless of size or price.

A trader's *slots* are the (symbol, minute) pairs in which they traded, and traders are compared by
the Jaccard similarity of their slots. A self-join on a single slot would be quadratic in the number
of traders in that slot, so candidate pairs must share *two* slots.

This produces no false negatives. Similar traders share at least k slots, where k is derived from
the size of the larger set. If that set is hashed into fewer than k buckets (`parts`), two shared slots
must fall in the same bucket. Bucket counts are powers of two, so those slots also share one of the
smaller set's coarser buckets. Each trader therefore emits a signature for every pair of slots in a
bucket, a few signatures per slot, and only traders with matching signatures are compared.

Many traders can still share two slots, such as a popular symbol's opening minutes. To limit this skew,
slots are sorted by ascending frequency and there are at most k / 2 buckets, which leaves surplus overlap.
That allows prefix filtering of the most frequent slots: signatures followed by too few slots are dropped.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, xxhash64

from tapewatch.functions.times import MINUTE, time_bucket
from tapewatch.plans.joins import join_high_fanout, join_on_hash
from tapewatch.plans.timeline import Sum, Timeline
from tapewatch.sources.scratch import materialize

_SLOT_KEYS = ("stock_symbol", "minute")

# Slots with more traders than this are treated as hot keys. Affects performance only, not results.
CROWD = 32

# Prevents floating-point error from rounding a whole-number product up to the next integer.
_EPSILON = 1e-6


def find_lockstep_traders(
    timed_trades: DataFrame, min_similarity: float = 0.1, min_slots: int = 10
) -> DataFrame:
    """Return all pairs of traders with at least `min_slots` each and exact Jaccard similarity >= `min_similarity`."""
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    if math.ceil(2 * min_slots * min_similarity / (1 + min_similarity) - _EPSILON) < 2:
        raise ValueError(
            "with these limits one chance meeting makes a pair; raise either of them"
        )

    slots = _find_shared_slots(timed_trades, min_slots)
    candidates = _generate_candidate_pairs(slots, min_similarity, min_slots)
    pair_slots = candidates.join(
        slots.selectExpr("trader_id AS smaller", *_SLOT_KEYS), "smaller"
    )
    overlap = pair_slots.join(
        slots.selectExpr("trader_id AS larger", *_SLOT_KEYS),
        ["larger", *_SLOT_KEYS],
        "left_semi",
    )
    return (
        overlap.groupBy("smaller", "larger", "both_sizes")
        .count()
        .selectExpr(
            "least(smaller, larger) AS trader_a",
            "greatest(smaller, larger) AS trader_b",
            "count AS shared_slots",
            "count / (both_sizes - count) AS similarity",
        )
        .where(col("similarity") >= min_similarity)
    )


def _find_shared_slots(timed_trades: DataFrame, min_slots: int) -> DataFrame:
    """Return the slots shared with any other trader, for each trader with at least `min_slots` slots.

    Each row has the trader's set size (`size`), hot slot count (`crowded`) and number of following rows (`later`).
    """
    minute = time_bucket("trade_micros", MINUTE).alias("minute")
    slots = timed_trades.select("trader_id", "stock_symbol", minute).distinct()
    set_sizes = (
        slots.groupBy("trader_id")
        .agg(count("*").alias("size"))
        .where(col("size") >= min_slots)
    )
    slot_frequencies = (
        slots.groupBy(*_SLOT_KEYS).agg(count("*").alias("crowd")).where("crowd > 1")
    )
    shared_slots = join_on_hash(
        join_on_hash(slots, slot_frequencies, _SLOT_KEYS), set_sizes, ["trader_id"]
    )
    shared_slots = materialize(shared_slots.withColumn("slot", xxhash64(*_SLOT_KEYS)))
    by_frequency = Timeline.of(shared_slots, ["trader_id"], ["crowd", "slot"])
    ranked = by_frequency.scan(
        later=Sum("1", "after"), crowded=Sum(f"int(crowd > {CROWD})", "all")
    )
    return materialize(ranked.rows, superseding=shared_slots)


def _generate_candidate_pairs(
    slots: DataFrame, min_similarity: float, min_slots: int
) -> DataFrame:
    """Generate candidate (`smaller`, `larger`) trader pairs for the similarity join, with no false negatives."""

    def required_overlap(combined_size: str) -> str:
        return f"ceil(({combined_size}) * {min_similarity / (1 + min_similarity)}D - {_EPSILON}D)"

    # Minimum overlap required with any smaller set. The bucket count is the largest power of two <= half of it.
    min_overlap = required_overlap(
        f"size + greatest({min_slots}, size * {min_similarity}D)"
    )
    num_buckets = expr(f"shiftleft(1L, length(bin({min_overlap} div 2)) - 1)")
    trader_cols = ("size", "parts", "crowded")
    signatures = (
        slots.withColumn("parts", num_buckets)
        .groupBy("trader_id", *trader_cols, expr("pmod(slot, parts)"))
        # The bucket count scales with set size, so each bucket holds a small multiple of 1 / min_similarity slots.
        .agg(expr("sort_array(collect_list(struct(crowd, slot, later))) AS part"))
        .selectExpr(
            "trader_id",
            *trader_cols,
            "part.slot AS slots",
            "posexplode(part) AS (index, one)",
        )
        .selectExpr(
            "trader_id", *trader_cols, "one", "explode(slice(slots, 1, index)) AS rarer"
        )
        .selectExpr(
            "xxhash64(one.slot, rarer) AS signature",
            "trader_id",
            *trader_cols,
            "one.later",
        )
    )

    def build_join_side(side: str, min_surplus: str) -> DataFrame:
        prefix_signatures = signatures.where(f"later >= least(crowded, {min_surplus})")
        return prefix_signatures.toDF(
            "signature", side, *[f"{side}_{name}" for name in (*trader_cols, "later")]
        )

    smaller = build_join_side("smaller", f"({required_overlap('2 * size')} - 1) div 2")
    larger = build_join_side("larger", f"{min_overlap} - parts - 1")
    return (
        join_high_fanout(smaller, larger, ["signature"])
        .withColumn("both_sizes", expr("smaller_size + larger_size"))
        # Every shared slot except the first in its bucket contributes at least one shared signature.
        .withColumn(
            "expected", expr(f"{required_overlap('both_sizes')} - larger_parts")
        )
        .withColumn(
            "spared", expr("least(expected - 1, smaller_crowded, larger_crowded)")
        )
        .where("least(smaller_later, larger_later) >= spared")
        .where(
            "smaller_size < larger_size OR (smaller_size = larger_size AND smaller < larger)"
        )
        .where(col("smaller_size") >= col("larger_size") * min_similarity - _EPSILON)
        .groupBy(
            "smaller", "larger", "both_sizes", expr("expected - spared AS required")
        )
        .count()
        .where("count >= required")
        .select("smaller", "larger", "both_sizes")
    )
