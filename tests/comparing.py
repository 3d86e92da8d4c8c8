"""Helpers for comparing Spark results with each other and with DuckDB, ignoring row order."""

import io
import math
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "trade_feed",
    "trade_messages",
    "trade_history",
    "ingest_runs",
    "order_events",
    "alert_decisions",
)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table_name in INPUT_TABLES:
            path = Path(data_dir, f"{table_name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return conn.sql(statement).to_arrow_table()


def values(df: DataFrame, *columns: str, by: str | None = None) -> list:
    """Collect one column as a list, or several as a list of tuples, sorted on `by` or else the selected columns."""
    table = df.orderBy(by or list(columns)).select(*columns).toArrow()
    column_values = [column.to_pylist() for column in table.columns]
    return column_values[0] if len(column_values) == 1 else list(zip(*column_values))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After `df` has been collected, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list populated on exit with the plan of every action and write in the block, from any thread or stream."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        count = status_store.executionsCount()
        return (
            status_store.executionsList(count - 1, 1).head().executionId()
            if count
            else -1
        )

    plans = []
    first_execution_id = get_latest_execution_id() + 1
    yield plans
    executions = map(
        status_store.execution, range(first_execution_id, get_latest_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match. Doubles use a tolerance, since summation order can vary."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _as_arrow(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return pa.table(
        [column.cast(_normalize_type(column.type)) for column in table.columns],
        table.column_names,
    )


def _normalize_type(arrow_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(arrow_type):
        return pa.timestamp("us")
    if pa.types.is_list(arrow_type):
        return pa.list_(arrow_type.value_type)
    return arrow_type


def _get_column_types(table: pa.Table) -> list[tuple]:
    return list(zip(table.schema.names, table.schema.types))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        rounded_floats = [
            (math.isnan(value), f"{value + 0.0:.7g}")
            for value in row
            if isinstance(value, float)
        ]
        return exact_values, [value is None for value in row], rounded_floats

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
