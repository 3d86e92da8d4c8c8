"""Queries for analyst review outcomes and the alert backlog."""

from pyspark.sql import DataFrame, SparkSession

from tapewatch.operators import reviews
from tapewatch.queries.common import read_scored_feed
from tapewatch.sources.inputs import read_decisions, read_runs


def alert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that analysts confirmed or dismissed, per rule."""
    return reviews.alert_outcomes(
        read_scored_feed(spark, data_dir), read_decisions(spark, data_dir)
    )


def alert_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open, reopened and overdue alerts per risk level as of each run."""
    decisions_df = read_decisions(spark, data_dir)
    runs_df = read_runs(spark, data_dir)
    return reviews.alert_backlog(
        read_scored_feed(spark, data_dir), decisions_df, runs_df
    )
