"""Helpers for reading and overwriting plain Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tapewatch.schema import TableSchema, to_ddl


def read_table(spark: SparkSession, path: str, schema: TableSchema) -> DataFrame:
    """Read a table with an explicit schema, dropping partition columns that are not in the schema."""
    return spark.read.schema(to_ddl(schema)).parquet(path).selectExpr(*schema)


def empty_table(spark: SparkSession, schema: TableSchema) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any plan that uses it."""
    null_exprs = [
        f"CAST(NULL AS {sql_type}) AS {name}" for name, sql_type in schema.items()
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def create_overwrite_writer(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer that overwrites the whole table, even if the session uses dynamic partition overwrite."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*partition_by)


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the whole table at `path` and read it back."""
    create_overwrite_writer(df, partition_by).parquet(path)
    return _read_with_same_schema(df, path)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Overwrite only the partitions present in `df` and read back the whole table."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_col
    ).parquet(path)
    return _read_with_same_schema(df, path)


def cluster_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance before a partitioned write to avoid small files and split large partitions across tasks."""
    return df.hint("rebalance", partition_col)


def _read_with_same_schema(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
