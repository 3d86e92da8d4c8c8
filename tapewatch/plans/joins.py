"""Skew-resistant equi-joins. Key comparison is null-safe, as in a GROUP BY.

Adaptive query execution (AQE) also splits skewed joins, but it detects skew by compressed size, and
duplicate trades compress to almost nothing. Joins on trades therefore salt their hot keys explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tapewatch.functions.evaluation import evaluate_once
from tapewatch.plans.slicing import estimate_slices_per_key
from tapewatch.sources.scratch import is_materialized, materialize, release, shared_path

# A table can be small on disk and still have too many rows for a hash table on every executor.
MAX_BROADCAST_ROWS = 2_000_000
# Approximate number of rows from each side in one tile of a tiled join.
TILE_ROWS = 128
# Maximum number of 64-bit words in a lookup's Bloom filter, regardless of the key count.
FILTER_WORDS = 2**20


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join a summary with one row per key onto `df`, using a left, inner or semi join.

    Aggregating and joining back replaces a whole-partition window, which would put a hot key's rows
    in one task. Spark estimates a summary's size from its input, so one that may be too large to
    broadcast is first materialized and measured. `df` is shuffled only if the summary really is too large.
    Hot keys are then detected by sampling `df`, or `like` if that has the same keys and is cheaper.

    A cluster requires a shared directory at any input size, so a missing one fails on small inputs too.
    """
    shared_path(df.sparkSession)
    if not is_materialized(summary):
        if _is_under_broadcast_threshold(summary):
            return join_on_keys(df, summary, keys, how)
        summary = materialize(summary)
    if _is_under_broadcast_threshold(summary) and summary.count() <= MAX_BROADCAST_ROWS:
        return join_on_keys(df, broadcast(summary), keys, how)
    df, summary = _salt_hot_keys(df, summary, keys, "_salt", like)
    return join_on_hash(df, summary.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def filter_by_keys(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key is in `lookup`. Intended for high-cardinality, unskewed inputs.

    Keys that take a few MB on disk take hundreds when broadcast, so they are always shuffled. Only their
    Bloom filter is broadcast, which drops most non-matching rows before the shuffle. More rows are
    shuffled as the filter saturates, but the result is always exact. `lookup` is evaluated twice.
    """
    types = dict(df.dtypes)
    lookup = lookup.selectExpr(
        *[f"CAST({key} AS {types[key]}) AS {key}" for key in keys]
    )
    word = f"pmod(_key_hash, {FILTER_WORDS})"
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(_key_hash, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    hashes = lookup.selectExpr(f"{_hash(keys)} AS _key_hash")
    bloom = hashes.groupBy(expr(f"{word} AS _word")).agg(
        expr(f"bit_or({bits}) AS _bits")
    )
    hashed = df.withColumn("_key_hash", evaluate_once(expr(_hash(keys))))
    candidates = hashed.join(
        broadcast(bloom),
        expr(f"{word} = _word AND (({bits}) & ~_bits) = 0"),
        "left_semi",
    )
    return join_on_hash(
        candidates.drop("_key_hash"), lookup.hint("merge"), keys, "left_semi"
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames, either or both of which may have hot keys."""
    if _is_under_broadcast_threshold(left) or _is_under_broadcast_threshold(right):
        return join_on_hash(left, right, keys)
    salted_left, replicated_right = _salt_hot_keys(left, right, keys, "_left_salt")
    right, left = _salt_hot_keys(
        replicated_right, salted_left, keys, "_right_salt", like=right
    )
    return join_on_hash(left, right, [*keys, "_left_salt", "_right_salt"]).drop(
        "_left_salt", "_right_salt"
    )


def join_high_fanout(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join distinct rows where a key with few input rows may produce a very large output.

    Sampling and AQE only consider input size, and would leave such a key in one task. This join counts
    the rows per key, drops unmatched keys and splits the rest into parts. Each pair of parts forms a tile,
    and tiles are spread over all tasks. Both sides are materialized, so the result is cheap to re-evaluate.
    """
    tagged_keys = left.selectExpr(*keys, "1 AS _left", "0 AS _right").union(
        right.selectExpr(*keys, "0", "1")
    )
    count_exprs = [
        expr(f"ceil(sum({side}) / {TILE_ROWS}) AS {side}_parts")
        for side in ("_left", "_right")
    ]
    part_counts = materialize(
        tagged_keys.groupBy(*keys)
        .agg(*count_exprs)
        .where("_left_parts > 0 AND _right_parts > 0")
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        tiled = materialize(join_summary(df, part_counts, keys, "inner"))
        tiled = tiled.withColumn(side, pmod(xxhash64(*df.columns), f"{side}_parts"))
        tiled = tiled.withColumn(
            other_side, explode(expr(f"sequence(0L, {other_side}_parts - 1)"))
        )
        tile = xxhash64(*keys, "_left", "_right").alias("_tile")
        # An explicit partition count stops AQE from coalescing partitions because their input is small.
        return tiled.select(*df.columns, tile).repartition(num_partitions, "_tile")

    tiled_left = assign_tiles(left, "_left", "_right")
    tiled_right = assign_tiles(right, "_right", "_left")
    release(part_counts)
    aliases = {key: f"_joined_{key}" for key in keys}
    joined = tiled_left.join(
        tiled_right.withColumnsRenamed(aliases).hint("merge"), "_tile"
    )
    return joined.where(_all_equal_sql(aliases)).drop("_tile", *aliases.values())


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join directly on the keys, preserving predicate pushdown and partitioning. Intended for a small `right`."""
    aliases = {key: f"_joined_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_on_hash(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on a hash of the keys without triggering a job. Intended for deduplicated tables, such as edges.

    Spark sorts quickly only when the first eight bytes of the first key differ, and ids and batch ids
    usually share that prefix. The join therefore uses a hash of all keys, then compares the keys to rule
    out collisions. Both sides then also come directly from a shuffle, which lets Spark split a hot key.
    """
    aliases = {key: f"_joined_{key}" for key in keys}
    # Equal numbers have the same hash only if their types also match.
    types = dict(left.dtypes)
    right_hash = _hash(
        [f"CAST({alias} AS {types[key]})" for key, alias in aliases.items()]
    )
    condition = expr(f"{_hash(keys)} = {right_hash} AND {_all_equal_sql(aliases)}")
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _all_equal_sql(aliases: dict[str, str]) -> str:
    """Build a null-safe equality predicate using `least`; with AND, Spark would extract extra join keys."""
    return f"least(true, {', '.join(f'{key} <=> {alias}' for key, alias in aliases.items())})"


def _hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _is_under_broadcast_threshold(df: DataFrame) -> bool:
    """Whether Spark's estimate of the table's bytes is within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _salt_hot_keys(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    like: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys of `skewed_df`, and replicate matching `replicated_df` rows once per salt value."""
    sample_source = skewed_df if like is None else like
    num_salts = estimate_slices_per_key(
        sample_source,
        keys,
        _resolve_record_id(sample_source, otherwise=monotonically_increasing_id()),
    )
    if num_salts is None:
        return skewed_df.withColumn(salt_col, lit(0)), replicated_df.withColumn(
            salt_col, lit(0)
        )
    # Unlike a random number, both the record id and the partition id are stable across task retries.
    salt_hash = xxhash64(_resolve_record_id(skewed_df, otherwise=spark_partition_id()))
    return (
        skewed_df.withColumn(salt_col, pmod(salt_hash, num_salts).cast("int")),
        replicated_df.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1))),
    )


def _resolve_record_id(df: DataFrame, otherwise: Column) -> Column:
    """Return the record id column, which may have a prefix such as ``buy_``, or `otherwise` if absent."""
    return next(
        (col(name) for name in df.columns if name.endswith("record_id")), otherwise
    )
