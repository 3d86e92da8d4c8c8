"""Per-symbol intraday trading profiles, so that a busy market open is not mistaken for a spike."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, posexplode

from tapewatch.functions.times import DAY, MINUTE, time_bucket
from tapewatch.sources.scratch import materialize

SLOT_LENGTH = 30 * MINUTE
SLOTS = DAY // SLOT_LENGTH

# Candidate strengths for the market-wide prior, as pseudocounts of trades.
PRIOR_STRENGTHS = tuple(2**power for power in range(2, 25))


def learn_intraday_shares(
    history: DataFrame, strengths: Sequence[float] = PRIOR_STRENGTHS
) -> DataFrame:
    """Estimate the `expected_share` of daily trades per symbol and half-hour slot from timestamped trades.

    Each symbol's counts are shrunk towards the market-wide profile. Trades arrive in bursts, so the
    counts are overdispersed; the prior strength is therefore selected by leave-one-day-out
    cross-validation.
    """
    day = time_bucket("trade_micros", DAY).alias("day")
    daily_counts = materialize(history.groupBy("stock_symbol", _slot(), day).count())
    market_shares = _market_profile(daily_counts)
    strength = _select_prior_strength(
        daily_counts.withColumn("market_share", market_shares[col("slot")]), strengths
    )

    slot_counts = daily_counts.groupBy("stock_symbol", "slot").agg(
        F.sum("count").alias("history_trades")
    )
    symbol_totals = daily_counts.groupBy("stock_symbol").agg(
        F.sum("count").alias("total")
    )
    share = (col("history_trades") + strength * col("market_share")) / (
        col("total") + strength
    )
    return (
        symbol_totals.select(
            "*", posexplode(market_shares).alias("slot", "market_share")
        )
        .join(slot_counts, ["stock_symbol", "slot"], "left")
        .fillna({"history_trades": 0})
        .select("stock_symbol", "slot", "history_trades", share.alias("expected_share"))
    )


def compare_with_feed(shares: DataFrame, incoming: DataFrame) -> DataFrame:
    """Join the count of timestamped incoming trades to the expected share for each symbol and slot."""
    observed = incoming.groupBy("stock_symbol", _slot()).agg(
        F.count("*").alias("feed_trades")
    )
    return (
        shares.join(observed, ["stock_symbol", "slot"], "left")
        .fillna({"feed_trades": 0})
        .select(
            "stock_symbol", "slot", "history_trades", "feed_trades", "expected_share"
        )
    )


def _slot() -> Column:
    return (
        pmod(time_bucket("trade_micros", SLOT_LENGTH), lit(SLOTS))
        .cast("int")
        .alias("slot")
    )


def _market_profile(daily_counts: DataFrame) -> Column:
    """Return an array literal of each slot's share of all trades. A pseudocount of 0.5 avoids zero shares."""
    counts = dict(daily_counts.groupBy("slot").agg(F.sum("count")).collect())
    smoothed_counts = [counts.get(slot, 0) + 0.5 for slot in range(SLOTS)]
    return lit([count / sum(smoothed_counts) for count in smoothed_counts])


def _select_prior_strength(
    daily_counts: DataFrame, strengths: Sequence[float]
) -> float:
    """Select a strength by leave-one-day-out cross-validation. Expects at most one row per symbol, day and slot."""

    def count_trades_by(*keys: str) -> Column:
        return F.sum("count").over(Window.partitionBy("stock_symbol", *keys))

    held_out = daily_counts.withColumn("total", count_trades_by()).withColumns(
        {
            "other_days": col("total") - count_trades_by("day"),
            "in_slot": count_trades_by("slot") - col("count"),
        }
    )
    log_likelihoods = held_out.selectExpr(
        *[
            f"coalesce(sum(count * ln((in_slot + {strength}D * market_share) / (other_days + {strength}D))), 0)"
            for strength in strengths
        ]
    ).first()
    return max(zip(log_likelihoods, strengths))[1]
