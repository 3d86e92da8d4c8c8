"""Skew-resistant ordered window functions.

A window partitioned by trader or symbol sorts all rows of a hot key in a single task. `Timeline`
produces the same results by splitting hot keys into ordered slices: each slice is windowed
separately, using aggregates or boundary rows from the other slices. If there are no hot keys, it
falls back to a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tapewatch.plans.joins import join_on_hash
from tapewatch.plans.slicing import IS_HOT, SLICE, choose_split_points, with_slices

FrameDirection = Literal["before", "after", "all"]


def _build_window_spec(
    partition_cols: Sequence[str], order_cols: Sequence[str], direction: FrameDirection
) -> WindowSpec:
    window = Window.partitionBy(*partition_cols)
    if direction == "all":
        return window
    # Spark evaluates a frame that ends at "unbounded following" in quadratic time, so use a
    # preceding frame with the sort order reversed instead.
    sort_fn = asc if direction == "before" else desc
    return window.orderBy(*map(sort_fn, order_cols)).rowsBetween(
        Window.unboundedPreceding, -1
    )


@dataclass(frozen=True)
class Sum:
    """The sum of a SQL expression over a key's preceding, following or all rows; 0 if there are none."""

    value: str
    reach: FrameDirection

    def aggregate(self, value: Column) -> Column:
        return F.sum(value)

    def of_slice(self, sort_key: Column) -> Column:
        return F.sum(expr(self.value))

    def combine(self, cols_nearest_first: Sequence[str]) -> Column:
        return expr(
            " + ".join(f"coalesce({column}, 0)" for column in cols_nearest_first)
        )


@dataclass(frozen=True)
class Nearest:
    """The nearest non-null value of a SQL expression before or after the current row; null if none."""

    value: str
    reach: Literal["before", "after"]

    def aggregate(self, value: Column) -> Column:
        return last(value, ignorenulls=True)

    def of_slice(self, sort_key: Column) -> Column:
        value = expr(self.value)
        agg_fn = max_by if self.reach == "before" else min_by
        return agg_fn(value, when(value.isNotNull(), sort_key))

    def combine(self, cols_nearest_first: Sequence[str]) -> Column:
        return coalesce(*cols_nearest_first)


@dataclass(frozen=True)
class Timeline:
    """A DataFrame ordered within each key. Chained operations reuse its slices; `rows` returns the result."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_hot_keys: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        like: DataFrame | None = None,
    ) -> "Timeline":
        """Build a timeline from `df`, partitioned by `keys` and ordered by `order_cols`.

        The order columns must be numeric, non-null and together unique within a key. Hot keys are
        detected by sampling `df`. Pass `like` to sample a DataFrame that has a similar distribution
        of keys and order values and is cheaper to compute.
        """
        split_points = choose_split_points(
            df if like is None else like, keys, order_cols
        )
        if not split_points:
            return cls(df, keys, order_cols, has_hot_keys=False)
        return cls(
            with_slices(df, keys, order_cols, split_points),
            keys,
            order_cols,
            has_hot_keys=True,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE, IS_HOT)

    @property
    def hot_rows(self) -> DataFrame:
        return self.sliced.where(IS_HOT)

    @property
    def partition(self) -> list[str]:
        """The window partition columns, chosen so that each partition fits in one task."""
        return [*self.keys, SLICE] if self.has_hot_keys else list(self.keys)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Timeline":
        """Filter rows or add columns without resampling."""
        return replace(self, sliced=func(self.sliced))

    def scan(self, **specs: Sum | Nearest) -> "Timeline":
        """Add running-sum and nearest-value columns, each named after its keyword argument."""
        df = self.sliced.withColumns(
            {
                name: spec.aggregate(expr(spec.value)).over(
                    _build_window_spec(self.partition, self.order, spec.reach)
                )
                for name, spec in specs.items()
            }
        )
        if not self.has_hot_keys:
            result_cols = {name: spec.combine([name]) for name, spec in specs.items()}
            return replace(self, sliced=df.withColumns(result_cols))
        # Safe to broadcast: there is one row per slice, and the sample size bounds the slice count.
        df = join_on_hash(
            df, broadcast(self._from_other_slices(specs)), self.partition, "left"
        )
        result_cols = {
            name: spec.combine([name, f"_other_{name}"]) for name, spec in specs.items()
        }
        return replace(
            self,
            sliced=df.withColumns(result_cols).drop(
                *[f"_other_{name}" for name in specs]
            ),
        )

    def neighbours(
        self,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        before: int = 0,
        after: int = 0,
    ) -> "Timeline":
        """Add ``build_columns(window)``, which may read at most `before` preceding and `after` following rows."""
        window_cols = build_columns(
            Window.partitionBy(*self.partition).orderBy(*self.order)
        )
        if not self.has_hot_keys:
            return replace(self, sliced=self.sliced.withColumns(window_cols))
        padded_df = self.sliced.withColumn("_borrowed", lit(False))
        for num_rows, sort_fn in ((before, desc), (after, asc)):
            if num_rows:
                padded_df = padded_df.unionByName(
                    self._borrowed_rows(num_rows, sort_fn)
                )
        return replace(
            self,
            sliced=padded_df.withColumns(window_cols)
            .where("NOT _borrowed")
            .drop("_borrowed"),
        )

    def _from_other_slices(self, specs: dict[str, Sum | Nearest]) -> DataFrame:
        """For each slice, combine the partial aggregates from the other slices of the same key."""
        sort_key = struct(*self.order)
        slices = self.hot_rows.groupBy(*self.partition)
        partial_aggs_df = slices.agg(
            *[spec.of_slice(sort_key).alias(name) for name, spec in specs.items()]
        )
        window_cols, combined_cols = {}, []
        for name, spec in specs.items():
            directions = ("before", "after") if spec.reach == "all" else (spec.reach,)
            for direction in directions:
                window_cols[f"_{direction}_{name}"] = spec.aggregate(col(name)).over(
                    _build_window_spec(self.keys, [SLICE], direction)
                )
            combined_cols.append(
                spec.combine(
                    [f"_{direction}_{name}" for direction in directions]
                ).alias(f"_other_{name}")
            )
        return partial_aggs_df.withColumns(window_cols).select(
            *self.partition, *combined_cols
        )

    def _borrowed_rows(
        self, num_rows: int, sort_fn: Callable[[str], Column]
    ) -> DataFrame:
        """Replicate the `num_rows` rows just outside one boundary of each slice into that slice.

        Only the first or last `num_rows` rows of a slice can be needed by other slices. A row may
        be replicated into several slices if the intervening ones have fewer than `num_rows` rows.
        """
        sort_cols = [sort_fn(column) for column in self.order]
        row_number = F.row_number().over(
            Window.partitionBy(*self.partition).orderBy(*sort_cols)
        )
        boundary_df = (
            self.hot_rows.withColumn("_depth", row_number)
            .where(f"_depth <= {num_rows}")
            .drop("_depth")
        )
        overlap_window = (
            Window.partitionBy(*self.keys)
            .orderBy(*sort_cols)
            .rowsBetween(-num_rows, -1)
        )
        return (
            boundary_df.withColumn(
                "_needed_by", collect_set(SLICE).over(overlap_window)
            )
            .withColumn(SLICE, explode(expr(f"array_remove(_needed_by, {SLICE})")))
            .drop("_needed_by")
            .withColumn("_borrowed", lit(True))
        )
