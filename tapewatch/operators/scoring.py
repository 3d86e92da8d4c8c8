"""The four detection rules and the risk score.

Each trade is compared with two baselines: its trader's mean quantity and its symbol's mean price. Both
cover all trades in the same *scope*, including the trade itself. The scope defaults to the batch, so a
score depends on which trades arrived together. See `tapewatch.operators.baselines` for alternatives.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, when

from tapewatch.functions.measures import change_pct
from tapewatch.plans.joins import join_summary

# Rules computed from the trade data, keyed by short name. The fourth rule only copies the upstream label.
DATA_RULES = {
    "volume": "rule_volume_spike",
    "spoofing": "rule_spoofing",
    "price": "rule_price_deviation",
}
RULES = {**DATA_RULES, "label": "rule_upstream_label"}
ANY_DATA_RULE = " OR ".join(DATA_RULES.values())

BATCH_KEYS = ("batch_id",)

# Floating-point error can shift the mean of identical prices. Deviations below this are treated as zero.
_DEVIATION_TOLERANCE_PCT = 1e-9


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the three data rules. A value equal to a threshold triggers the rule."""

    volume_ratio: float = 5.0
    order_size: int = 50_000
    price_deviation_pct: float = 20.0


DEFAULT_THRESHOLDS = Thresholds()


def with_baselines(trades: DataFrame, scope: Sequence[str] = BATCH_KEYS) -> DataFrame:
    """Add each trade's baselines within `scope` and its deviations from them."""
    trader_keys = [*scope, "trader_id"]
    symbol_keys = [*scope, "stock_symbol"]
    trader_stats = trades.groupBy(*trader_keys).agg(
        avg("quantity").alias("avg_trader_quantity"),
        count("*").alias("trader_trade_count"),
    )
    symbol_stats = trades.groupBy(*symbol_keys).agg(
        avg("price").alias("avg_stock_price")
    )
    return with_deviations(
        join_summary(
            join_summary(trades, trader_stats, trader_keys),
            symbol_stats,
            symbol_keys,
            like=trades,
        )
    )


def with_deviations(trades: DataFrame) -> DataFrame:
    """Add each trade's volume ratio to `avg_trader_quantity` and price deviation from `avg_stock_price`."""
    deviation = F.abs(change_pct("price", "avg_stock_price"))
    return trades.withColumns(
        {
            "volume_spike_ratio": expr("quantity / avg_trader_quantity"),
            "price_deviation_pct": when(
                deviation < _DEVIATION_TOLERANCE_PCT, 0.0
            ).otherwise(deviation),
        }
    )


def apply_rules(
    trades: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the four rule results, `risk_score` (one point per triggered rule) and `is_flagged`.

    A rule evaluates to false, never null, when its baseline or the label is missing.
    """
    conditions = {
        "rule_volume_spike": f"volume_spike_ratio >= double('{thresholds.volume_ratio}')",
        "rule_spoofing": f"quantity >= {thresholds.order_size}",
        "rule_price_deviation": f"price_deviation_pct >= double('{thresholds.price_deviation_pct}')",
        "rule_upstream_label": "is_suspicious",
    }
    return (
        trades.withColumns(
            {
                rule: expr(f"({condition}) IS TRUE")
                for rule, condition in conditions.items()
            }
        )
        .withColumn(
            "risk_score", expr(" + ".join(f"int({rule})" for rule in conditions))
        )
        .withColumn("is_flagged", expr("risk_score >= 1"))
    )


def score_trades(
    trades: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    scope: Sequence[str] = BATCH_KEYS,
) -> DataFrame:
    """Add baselines, rule results, `risk_score` and `is_flagged` to valid trades."""
    return apply_rules(with_baselines(trades, scope), thresholds)


def count_trades_per_batch(scored_trades: DataFrame) -> DataFrame:
    """Return the total, flagged and clean counts of scored trades per batch."""
    return scored_trades.groupBy("batch_id").agg(
        count("*").alias("total_trades"),
        count_if("is_flagged").alias("flagged_count"),
        count_if(~col("is_flagged")).alias("clean_count"),
    )
