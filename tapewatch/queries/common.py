"""Input readers and helpers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from tapewatch.operators.cleaning import filter_timed_trades, filter_valid_trades
from tapewatch.operators.scoring import score_trades
from tapewatch.operators.staging import stage_trades
from tapewatch.sources.inputs import read_feed, read_history
from tapewatch.sources.scratch import create_scratch_folder
from tapewatch.sources.warehouse import Warehouse


def read_valid_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_trades(read_feed(spark, data_dir))


def read_timed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_timed_trades(read_valid_feed(spark, data_dir))


def read_scored_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_trades(read_valid_feed(spark, data_dir))


def read_valid_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_trades(read_history(spark, data_dir))


def read_staged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_trades(read_history(spark, data_dir))


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))
