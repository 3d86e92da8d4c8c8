"""Alert review metrics: outcomes per rule and the analyst backlog.

An alert is a flagged record. Its state is its latest outcome, ordered by decision time and then by
decision_id. An alert is open if it has no outcome or its latest outcome reopened it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    inline,
    lag,
    last,
    lit,
    sequence,
    size,
    struct,
    unix_micros,
    upper,
)

from tapewatch.functions.measures import TRADE_LEVELS, risk_level
from tapewatch.functions.times import HOUR
from tapewatch.operators.cleaning import with_ingestion_time
from tapewatch.operators.scoring import RULES
from tapewatch.schema import CONFIRMED, DISMISSED, REOPENED


def alert_outcomes(scored_trades: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return counts by state, single-rule counts and the confirmation rate of decided alerts, per rule and `any`."""
    alerts = scored_trades.where("is_flagged").join(
        _get_latest_outcomes(decisions), "record_id", "left"
    )
    metrics = {
        "alert_count": "true",
        "confirmed_count": f"outcome = '{CONFIRMED}'",
        "dismissed_count": f"outcome = '{DISMISSED}'",
        "open_count": f"coalesce(outcome = '{REOPENED}', true)",
        "sole_confirmed": f"outcome = '{CONFIRMED}' AND risk_score = 1",
        "sole_dismissed": f"outcome = '{DISMISSED}' AND risk_score = 1",
    }

    def summarize_rule(name: str, rule: str) -> Column:
        counts = [
            count_if(expr(f"{rule} AND {condition}")).alias(metric)
            for metric, condition in metrics.items()
        ]
        return struct(lit(name).alias("rule_name"), *counts)

    summaries = array(
        *[summarize_rule(name, rule) for name, rule in {**RULES, "any": "true"}.items()]
    )
    rate = expr("try_divide(confirmed_count, confirmed_count + dismissed_count)")
    return (
        alerts.agg(summaries.alias("rows"))
        .select(inline("rows"))
        .withColumn("confirmation_rate", rate)
    )


def alert_backlog(
    scored_trades: DataFrame,
    decisions: DataFrame,
    runs: DataFrame,
    overdue_after: int = 72 * HOUR,
) -> DataFrame:
    """Count the total raised, open, reopened and overdue alerts per risk level as of the start of each run.

    An alert is raised at the start of its batch's run, and is excluded if that run is not in `runs`. A decision
    applies from its own timestamp, even if that is earlier. Open alerts older than `overdue_after` are overdue.

    Alerts are not replicated per run. Each one emits deltas for the few runs in which its state changes,
    and only the aggregated deltas are carried forward.
    """
    # Collects only one timestamp per run to the driver.
    run_starts = [
        start for (start,) in runs.select(unix_micros("started_at")).collect()
    ]

    def get_next_run_index(time_col: str) -> Column:
        return size(
            F.filter(
                lit(run_starts).cast("array<bigint>"),
                lambda start: start < unix_micros(time_col),
            )
        )

    alerts = with_ingestion_time(scored_trades.where("is_flagged"), runs).where(
        "ingestion_timestamp IS NOT NULL"
    )
    alert = struct(
        risk_level("risk_score").alias("risk_level"),
        col("ingestion_timestamp").alias("raised"),
    )
    alert_events = alerts.select(
        "record_id",
        alert.alias("alert"),
        get_next_run_index("ingestion_timestamp").alias("run"),
    )
    outcome_events = _get_latest_outcomes(
        decisions, get_next_run_index("decided_at").alias("run")
    )
    events = alert_events.unionByName(outcome_events, allowMissingColumns=True)

    # A record has at most one decision per run here, so the window partitions stay small.
    window = Window.partitionBy("record_id").orderBy("run", col("alert").isNotNull())
    filled = events.withColumns(
        {
            name: last(name, ignorenulls=True).over(window)
            for name in ("alert", "outcome")
        }
    )
    state_flags = {
        "raised_count": lit(1),
        "open_count": expr(f"int(coalesce(outcome = '{REOPENED}', true))"),
        "reopened_count": expr(f"int(outcome <=> '{REOPENED}')"),
    }
    deltas = (
        filled.where("alert IS NOT NULL")
        .withColumns(
            {
                name: flag - lag(flag, 1, 0).over(window)
                for name, flag in state_flags.items()
            }
        )
        .groupBy("alert.risk_level", "alert.raised", "run")
    )
    sum_exprs = [F.sum(name).alias(name) for name in state_flags]
    cohorts = deltas.agg(*sum_exprs).withColumn(
        "run", explode(sequence("run", lit(len(run_starts))))
    )
    cohorts = cohorts.groupBy("run", "risk_level", "raised").agg(*sum_exprs)

    risk_levels = explode(lit(list(TRADE_LEVELS))).alias("risk_level")
    run_spine = runs.select(
        "batch_id",
        "started_at",
        get_next_run_index("started_at").alias("run"),
        risk_levels,
    )
    is_overdue = f"unix_micros(started_at) - unix_micros(raised) > {overdue_after}"
    return (
        run_spine.join(cohorts, ["run", "risk_level"], "left")
        .fillna(0, list(state_flags))
        .groupBy("batch_id", "risk_level")
        .agg(
            *sum_exprs,
            expr(f"sum(if({is_overdue}, open_count, 0)) AS overdue_count"),
            expr("min(if(open_count > 0, raised, NULL)) AS oldest_open_at"),
        )
    )


def _get_latest_outcomes(decisions: DataFrame, *group_cols: Column) -> DataFrame:
    """Return the latest state-changing `outcome` per record and any additional `group_cols`."""
    return (
        decisions.where("record_id IS NOT NULL AND decided_at IS NOT NULL")
        .withColumn("outcome", upper("outcome"))
        .where(col("outcome").isin(CONFIRMED, DISMISSED, REOPENED))
        .groupBy("record_id", *group_cols)
        .agg(expr("max_by(outcome, struct(decided_at, decision_id)) AS outcome"))
    )
