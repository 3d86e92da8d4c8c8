"""Classifier features: trade size, side, and time gap to the nearest opposite-side trades.

All features are binary, and numeric values use cumulative thresholds, so any number of trades
aggregates to a few thousand feature combinations. No feature depends on the upstream labels.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tapewatch.functions.times import HOUR, MINUTE, SECOND
from tapewatch.operators.cleaning import with_trade_time
from tapewatch.operators.counterparties import LOT_KEYS
from tapewatch.operators.spoofing import TRADER_SYMBOL_KEYS
from tapewatch.operators.wash import WASH_JOIN_KEYS, with_opposite_gap
from tapewatch.schema import SELL

FEATURE_INPUTS = (*WASH_JOIN_KEYS, "order_type", "timestamp")

_QUANTITY_THRESHOLDS = [
    digit * 10**power for power in range(1, 6) for digit in (1, 2, 5)
]
_GAP_THRESHOLDS = [SECOND, 10 * SECOND, MINUTE, 10 * MINUTE, HOUR]

# SQL predicates on the output of `with_features`. Order must match saved model weights. Null is treated as false.
FEATURE_EXPRESSIONS = (
    *[f"quantity >= {threshold}" for threshold in _QUANTITY_THRESHOLDS],
    *[f"reversal_gap <= {threshold}" for threshold in _GAP_THRESHOLDS],
    *[f"match_gap <= {threshold}" for threshold in _GAP_THRESHOLDS],
    # Equal gaps almost always mean the reversal and the match are the same trade, indicating a wash trade.
    "reversal_gap = match_gap",
    "is_sell",
    "trade_timestamp IS NULL",
)


def with_features(trades: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add the columns used by `FEATURE_EXPRESSIONS` to valid trades. Requires a record_id column.

    Gaps are measured to two nearest opposite-side trades within the same `scope`: the *reversal*
    (same trader and symbol) and the *match* (same lot, any trader).
    Trades without a timestamp are kept, but their side is set to null so they cannot be either.
    """
    prepared = with_trade_time(trades).withColumns(
        {
            "is_sell": col("order_type") == SELL,
            "trade_micros": expr("coalesce(unix_micros(trade_timestamp), 0)"),
            "order_type": expr("if(trade_timestamp IS NULL, NULL, order_type)"),
        }
    )
    with_reversals = with_opposite_gap(
        prepared, [*scope, *TRADER_SYMBOL_KEYS], "reversal_gap"
    )
    return with_opposite_gap(
        with_reversals, [*scope, *LOT_KEYS], "match_gap", like=prepared
    )
