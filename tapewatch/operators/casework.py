"""Build cases, supporting evidence and review samples from scored trades for compliance analysts."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    lead,
    lit,
    md5,
    struct,
)

from tapewatch.functions.measures import TRADE_LEVELS, risk_level
from tapewatch.functions.times import MINUTE
from tapewatch.operators.cleaning import TRADE_ORDER, filter_timed_trades
from tapewatch.operators.scoring import DEFAULT_THRESHOLDS, Thresholds, score_trades
from tapewatch.operators.spoofing import TRADER_SYMBOL_KEYS
from tapewatch.plans.joins import join_summary
from tapewatch.plans.ranks import top_n_per_group
from tapewatch.plans.sessions import merge_intervals
from tapewatch.plans.timeline import Timeline
from tapewatch.sources.scratch import materialize


def alert_cases(scored_trades: DataFrame, max_gap: int = 30 * MINUTE) -> DataFrame:
    """Sessionize alerts into cases per trader and symbol, splitting on gaps longer than `max_gap`.

    The case ID is the record_id of its first alert. Alerts without a parseable timestamp are dropped.
    """
    alerts = filter_timed_trades(scored_trades.where("is_flagged")).selectExpr(
        *TRADER_SYMBOL_KEYS,
        "trade_micros AS first_micros",
        "trade_micros AS last_micros",
        "struct(trade_micros, record_id) AS first_alert",
        "1L AS alert_count",
        "risk_score AS max_score",
        "quantity AS total_quantity",
    )
    aggregations = {
        "first_alert": F.min,
        "alert_count": F.sum,
        "max_score": F.max,
        "total_quantity": F.sum,
    }
    return merge_intervals(
        alerts, TRADER_SYMBOL_KEYS, max_gap, aggregations
    ).selectExpr(
        "first_alert.record_id AS case_id",
        *TRADER_SYMBOL_KEYS,
        "timestamp_micros(first_micros) AS opened_at",
        "timestamp_micros(last_micros) AS closed_at",
        "alert_count",
        "max_score",
        "total_quantity",
    )


def collect_alert_evidence(
    trades: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    min_score: int = TRADE_LEVELS["HIGH"],
    context_size: int = 5,
) -> DataFrame:
    """Return each high-risk trade with up to `context_size` trades before and after it, per trader and symbol.

    High-risk trades are rare, so only the trader and symbol pairs that have one are shuffled and sorted.
    """
    details = struct(
        "record_id", "trade_id", "trade_timestamp", "order_type", "quantity", "price"
    )

    def surrounding_trades(window: WindowSpec) -> dict[str, Column]:
        def trades_at(offsets: range) -> Column:
            return array_compact(
                array(*[lead("_details", offset).over(window) for offset in offsets])
            )

        return {
            "trades_before": trades_at(range(-context_size, 0)),
            "trades_after": trades_at(range(1, context_size + 1)),
        }

    alerts = score_trades(trades, thresholds).where(col("risk_score") >= min_score)
    alerts = materialize(alerts.select("record_id", *TRADER_SYMBOL_KEYS, "risk_score"))
    related_trades = join_summary(
        trades,
        alerts.select(*TRADER_SYMBOL_KEYS).distinct(),
        TRADER_SYMBOL_KEYS,
        "left_semi",
    )
    detailed_trades = filter_timed_trades(related_trades).withColumn(
        "_details", details
    )
    timeline = Timeline.of(
        detailed_trades,
        TRADER_SYMBOL_KEYS,
        TRADE_ORDER,
        like=filter_timed_trades(trades),
    )
    return (
        timeline.neighbours(surrounding_trades, before=context_size, after=context_size)
        .rows.join(alerts.drop(*TRADER_SYMBOL_KEYS), "record_id")
        .select(
            "_details.*",
            *TRADER_SYMBOL_KEYS,
            "risk_score",
            "trades_before",
            "trades_after",
        )
    )


def review_sample(
    scored_trades: DataFrame, per_stratum: int = 25, seed: int = 42
) -> DataFrame:
    """Return a deterministic sample stratified by batch and risk level, with sampling weights."""
    stratum_keys = ["batch_id", "risk_level"]
    population = scored_trades.withColumn("risk_level", risk_level("risk_score"))
    # Sampling and counting both read the risk levels, so materialize to avoid scoring twice.
    population = materialize(population.select("record_id", "trade_id", *stratum_keys))
    sample_hash = md5(concat(lit(f"{seed}:"), col("record_id").cast("string")))
    sample = top_n_per_group(
        population, stratum_keys, [sample_hash, col("record_id")], per_stratum, "draw"
    )
    stratum_sizes = population.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_size")
    )
    return sample.join(stratum_sizes, stratum_keys).selectExpr(
        "record_id",
        *stratum_keys,
        "trade_id",
        "stratum_size",
        f"stratum_size / least(stratum_size, {per_stratum}) AS sample_weight",
    )
