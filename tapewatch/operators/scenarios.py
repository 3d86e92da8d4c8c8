"""Inject synthetic market abuse into real trades to measure the rules' detection rate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    explode,
    lit,
    md5,
    sequence,
    substring,
    when,
)

from tapewatch.functions.measures import notional
from tapewatch.schema import BUY, SELL, SPOOFING, TRADE, WASH_TRADE

NO_SCENARIO = "NONE"

# The inclusive (min, max) quantity for each scenario, and the exchange used for injected wash trades.
INJECTED_QUANTITY_RANGES = {WASH_TRADE: (5_000, 20_000), SPOOFING: (50_000, 200_000)}
WASH_EXCHANGE = "NSE"


def inject_scenarios(
    trades: DataFrame, seed: int = 42, wash_pct: int = 5, spoof_pct: int = 5
) -> DataFrame:
    """Replace sampled trades with either a labelled wash trade pair (two legs) or one oversized SELL.

    Sampling uses a hash of the seed and the trade id, so it is deterministic across clusters and
    retries, and a resent trade is treated the same as the original.
    """
    if min(wash_pct, spoof_pct) < 0 or wash_pct + spoof_pct > 100:
        raise ValueError(
            "wash_pct and spoof_pct must be percentages that add up to at most 100"
        )

    def get_hash_bucket(word_index: int, num_buckets: int) -> Column:
        return (
            conv(substring("_digest", 8 * word_index + 1, 8), 16, 10).cast("bigint")
            % num_buckets
        )

    def sample_quantity(scenario_name: str) -> Column:
        min_quantity, max_quantity = INJECTED_QUANTITY_RANGES[scenario_name]
        return (
            min_quantity + get_hash_bucket(1, max_quantity - min_quantity + 1)
        ).cast("int")

    def apply_overrides(
        column: str, *cases: tuple[Column, Column | str | bool]
    ) -> Column:
        return coalesce(
            *[when(condition, value) for condition, value in cases], col(column)
        )

    percentile = get_hash_bucket(0, 100)
    scenario = (
        when(percentile >= 100 - spoof_pct, SPOOFING)
        .when(percentile >= 100 - spoof_pct - wash_pct, WASH_TRADE)
        .otherwise(NO_SCENARIO)
    )
    is_wash = col("scenario") == WASH_TRADE
    is_spoof = col("scenario") == SPOOFING
    is_injected = is_wash | is_spoof
    is_second_leg = col("leg") == 1
    overrides = {
        "trade_id": [(is_second_leg, concat("trade_id", lit("-S")))],
        "exchange": [(is_wash, WASH_EXCHANGE)],
        "order_type": [(is_spoof | is_second_leg, SELL), (is_wash, BUY)],
        "quantity": [
            (is_wash, sample_quantity(WASH_TRADE)),
            (is_spoof, sample_quantity(SPOOFING)),
        ],
        "is_suspicious": [(is_injected, True)],
        "suspicious_type": [(is_injected, col("scenario"))],
    }
    return (
        trades.withColumn("_digest", md5(concat(lit(f"{seed}:"), "trade_id")))
        .withColumn("scenario", scenario)
        .withColumn("leg", explode(sequence(lit(0), is_wash.cast("int"))))
        .withColumns(
            {
                column: apply_overrides(column, *cases)
                for column, cases in overrides.items()
            }
        )
        .withColumn(
            "trade_value",
            apply_overrides("trade_value", (is_injected, F.round(notional(), 2))),
        )
        .select("record_id", "leg", "scenario", "batch_id", *TRADE)
    )
