"""Recurrences: values that depend on the previous row's result, which window functions cannot express."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, expr, lit, max_by, row_number, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapewatch.plans.joins import join_on_hash
from tapewatch.plans.slicing import IS_HOT, SLICE
from tapewatch.plans.timeline import Timeline


def fold_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    inputs: Sequence[str],
    state_schema: str,
    step: Callable[..., tuple],
) -> DataFrame:
    """Append the state columns returned by ``step(previous_state, *inputs)`` to each row.

    The state is None for the first row of each key. Spark sorts the rows and streams them in
    Arrow batches, so only one state is held at a time. Each key is still processed by a single task,
    so pass slices or aggregates, never the raw rows of a potentially hot key.
    """
    state_type = StructType.fromDDL(state_schema)
    state_fields = to_arrow_schema(state_type)

    def fold_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            states = []
            for is_first_row, *values in zip(
                *(batch[name].to_pylist() for name in ("_opens_key", *inputs))
            ):
                state = step(None if is_first_row else state, *values)
                states.append(state)
            result = batch.drop_columns("_opens_key")
            for index, field in enumerate(state_fields):
                result = result.append_column(
                    field,
                    pa.array([row_state[index] for row_state in states], field.type),
                )
            yield result

    is_first_row = row_number().over(Window.partitionBy(*keys).orderBy(*order)) == 1
    sorted_df = df.withColumn("_opens_key", is_first_row).sortWithinPartitions(
        *keys, *order
    )
    return sorted_df.mapInArrow(
        fold_batches, StructType(df.schema.fields + state_type.fields)
    )


def with_bounded_counter(
    timeline: Timeline, min_col: str, max_col: str, output_col: str
) -> DataFrame:
    """Add the value of a per-key bounded counter immediately before each row.

    The counter starts at 0. Each row increments it and then clamps it between the row's
    `min_col` and `max_col` values, where ``0 <= min_col <= max_col``.

    Any sequence of these steps composes into a single step: add `shift`, then clamp to [`low`, `high`].
    Each slice of a hot key can therefore compute its composed step without knowing the counter, and
    the same fold over those few composed steps gives each slice its initial value.
    """

    def compose_steps(
        state: tuple | None, increment: int, lower: int, upper: int
    ) -> tuple:
        """Return the composed step excluding this row, followed by the one including it."""
        shift, low, high = state[3:] if state else (0, 0, 2**62)
        bounds = (min(max(bound + increment, lower), upper) for bound in (low, high))
        return (shift, low, high, shift + increment, *bounds)

    state_cols = ["_shift", "_low", "_high", "_next_shift", "_next_low", "_next_high"]
    state_schema = ", ".join(f"{column} bigint" for column in state_cols)
    steps = timeline.sliced.withColumn("_step", lit(1))
    df = fold_in_order(
        steps,
        timeline.partition,
        timeline.order,
        ["_step", min_col, max_col],
        state_schema,
        compose_steps,
    )
    if timeline.has_hot_keys:
        composed_step = expr(
            "struct(_next_shift AS step, _next_low AS low, _next_high AS high)"
        )
        slices = (
            df.where(IS_HOT)
            .groupBy(*timeline.partition)
            .agg(max_by(composed_step, struct(*timeline.order)).alias("whole"))
            .select(*timeline.partition, "whole.*")
        )
        starts = fold_in_order(
            slices,
            timeline.keys,
            [SLICE],
            ["step", "low", "high"],
            state_schema,
            compose_steps,
        )
        starts = starts.selectExpr(
            *timeline.partition, "least(greatest(_shift, _low), _high) AS _start"
        )
        # Safe to broadcast: there is one row per slice, and the sample size bounds the slice count.
        df = join_on_hash(df, broadcast(starts), timeline.partition, "left").fillna(
            {"_start": 0}
        )
    else:
        df = df.withColumn("_start", lit(0))
    counter = expr("least(greatest(_start + _shift, _low), _high)")
    return df.withColumn(output_col, counter).drop(
        "_step", "_start", SLICE, IS_HOT, *state_cols
    )
