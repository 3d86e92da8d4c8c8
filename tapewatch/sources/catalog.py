"""Helpers for registering tables and views so that any session sharing the catalog can query them.

They are registered in the session's current database. They outlive the application if the catalog
is persistent, such as a Hive metastore.
"""

from pyspark.sql import SparkSession

from tapewatch.schema import TableSchema, to_ddl
from tapewatch.sources.files import Folder
from tapewatch.time_limits import check_deadline


def register_external_table(
    spark: SparkSession, name: str, path: str, schema: TableSchema
) -> None:
    """Register an external table with a fixed schema over all Parquet files under `path`, without modifying them."""
    check_deadline()
    location = Folder(spark, path).path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {name} ({to_ddl(schema)}) USING parquet
        OPTIONS (recursiveFileLookup true) LOCATION '{location}'""")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")


def create_or_replace_view(spark: SparkSession, name: str, query: str) -> None:
    """Create a persistent view, or atomically update its definition so that it stays available to readers."""
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
    )


def parquet_relation(path: str) -> str:
    """Return a SQL table reference for the Parquet data at `path`."""
    return f"parquet.`{path.replace('`', '``')}`"
