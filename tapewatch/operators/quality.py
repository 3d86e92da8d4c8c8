"""Run data quality checks on staged trades and find the rows that fail them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from tapewatch.schema import BUY, SELL

# Rows with the same trade id are duplicates if these fields match, and different versions otherwise.
TRADE_TERMS = ("trader_id", "stock_symbol", "order_type", "quantity", "price")


@dataclass(frozen=True)
class QualityChecks:
    """Column-level data quality constraints for a table."""

    unique: Sequence[str] = ()
    not_null: Sequence[str] = ()
    accepted_values: Mapping[str, Sequence[str]] = field(default_factory=dict)


STAGED_TRADE_CHECKS = QualityChecks(
    unique=("trade_id",),
    not_null=("trade_id", "trader_id", "order_type", "quantity", "price"),
    accepted_values={"order_type": (BUY, SELL)},
)


def build_quality_report(
    df: DataFrame, checks: QualityChecks = STAGED_TRADE_CHECKS
) -> DataFrame:
    """Return one row per check, with its number of `failures` and whether it `passed`.

    `not_null` counts one failure per row. `unique` and `accepted_values` count one per distinct
    offending value and ignore nulls. Every check runs even if others fail.

    The input is scanned once: each row is exploded into one value per check, and one aggregation counts them.
    """
    check_exprs = {
        ("not_null", name): when(isnull(name), lit("")) for name in checks.not_null
    }
    check_exprs |= {("unique", name): col(name) for name in checks.unique}
    for name, accepted in checks.accepted_values.items():
        check_exprs["accepted_values", name] = when(
            ~col(name).isin(*accepted), col(name)
        )
    exploded = posexplode(
        array(*[expr.cast("string") for expr in check_exprs.values()])
    ).alias("check", "value")
    value_counts = (
        df.select(exploded).where("value IS NOT NULL").groupBy("check", "value").count()
    )
    failure_exprs = {
        "not_null": "count",
        "unique": "bigint(count > 1)",
        "accepted_values": "1L",
    }
    results = [
        struct(
            lit(check_type).alias("check_name"),
            lit(name).alias("column_name"),
            F.expr(
                f"coalesce(sum(if(check = {index}, {failure_exprs[check_type]}, 0)), 0) AS failures"
            ),
        )
        for index, (check_type, name) in enumerate(check_exprs)
    ]
    report = value_counts.agg(array(*results).alias("results")).select(
        inline("results")
    )
    return report.withColumn("passed", F.expr("failures = 0"))


def duplicate_trade_ids(staged_trades: DataFrame) -> DataFrame:
    """Return the trade ids that occur more than once. A `version_count` of 1 means all rows have the same terms."""
    versions = staged_trades.groupBy("trade_id", *TRADE_TERMS).agg(
        count("*").alias("copies"),
        F.min("ingestion_timestamp").alias("first_at"),
        F.max("ingestion_timestamp").alias("last_at"),
    )
    id_counts = versions.groupBy("trade_id").agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("version_count"),
        F.min("first_at").alias("first_ingested_at"),
        F.max("last_at").alias("last_ingested_at"),
    )
    return id_counts.where("row_count > 1")


def invalid_sides(staged_trades: DataFrame) -> DataFrame:
    """Return trades with a null or unknown side and the check they fail, for reporting to their senders."""
    side = col("order_type")
    return staged_trades.where(side.isNull() | ~side.isin(BUY, SELL)).select(
        when(side.isNull(), "not_null")
        .otherwise("accepted_values")
        .alias("check_name"),
        "trade_id",
        "trader_id",
        "trader_desk",
        "order_type",
        "ingestion_timestamp",
    )
