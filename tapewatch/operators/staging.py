"""The staging layer between the stored raw trades and all reports.

It is defined as SQL strings so that the published view and the DataFrame version share one definition.
"""

from pyspark.sql import DataFrame

from tapewatch.operators.cleaning import VALIDATION_RULES
from tapewatch.schema import BUY, NORMAL, SELL

# Unlike ingestion, staging accepts trades with a missing symbol.
_STAGING_FILTER = " AND ".join(
    check for reason, check in VALIDATION_RULES.items() if reason != "no_stock_symbol"
)

_STAGED_COLUMNS = (
    "trade_id",
    "trader_id",
    "trader_desk",
    *(
        f"upper({column}) AS {column}"
        for column in ("stock_symbol", "exchange", "order_type")
    ),
    "quantity",
    "price",
    "trade_value",
    "is_suspicious",
    f"coalesce(suspicious_type, '{NORMAL}') AS suspicious_type",
    "ingestion_timestamp",
    f"quantity * price * decode(order_type, '{BUY}', 1, '{SELL}', -1) AS signed_trade_value",
)


def stage_trades(raw_trades: DataFrame) -> DataFrame:
    """Return valid trades with upper-cased codes, a default `suspicious_type` and a value signed by side.

    The sign uses the raw `order_type`, so a stored ``buy`` becomes BUY with a null signed value.
    """
    return raw_trades.where(_STAGING_FILTER).selectExpr(*_STAGED_COLUMNS)


def build_staging_sql(source_table: str) -> str:
    """Return the SQL equivalent of `stage_trades` over `source_table`."""
    return f"SELECT {', '.join(_STAGED_COLUMNS)} FROM {source_table} WHERE {_STAGING_FILTER}"
