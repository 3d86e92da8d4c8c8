"""Trade metrics, rates and the risk bands that reports derive from them."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tapewatch.schema import BUY, SELL

CLEAN = "CLEAN"

# Minimum score for each trade risk level, and minimum percentage for each trader risk band.
TRADE_LEVELS = {"HIGH": 3, "MEDIUM": 2, "LOW": 1}
TRADER_BANDS = {"HIGH RISK": 20, "MEDIUM RISK": 10, "LOW RISK": 5}


def notional() -> Column:
    """Return the notional value of a trade: quantity times price, unsigned and unrounded."""
    return expr("quantity * price")


def side_sign() -> Column:
    """Return the sign of the trade side: 1 for BUY, -1 for SELL, otherwise 0."""
    return expr(f"decode(order_type, '{BUY}', 1, '{SELL}', -1, 0)")


def change_pct(value: str, base: str) -> Column:
    """Return the signed percentage change from `base` to `value`."""
    return expr(f"({value} - {base}) / {base} * 100")


def rate_pct(numerator: str, denominator: str) -> Column:
    """Return one count as a percentage of another, rounded half up to two decimal places.

    Rounding uses integer arithmetic, so floating-point error cannot push a rate across a
    band threshold.
    """
    return expr(
        f"(({numerator} * 20000 + {denominator}) div (2 * {denominator})) / 100D"
    )


def risk_level(score: str) -> Column:
    """Map a trade's risk score to its risk level."""
    return _classify_by_threshold(score, TRADE_LEVELS)


def trader_band(rate: str) -> Column:
    """Map a trader's percentage of suspicious trades to a risk band."""
    return _classify_by_threshold(rate, TRADER_BANDS)


def _classify_by_threshold(column: str, thresholds: dict[str, int]) -> Column:
    cases = " ".join(
        f"WHEN {column} >= {threshold} THEN '{label}'"
        for label, threshold in thresholds.items()
    )
    return expr(f"CASE {cases} ELSE '{CLEAN}' END")
