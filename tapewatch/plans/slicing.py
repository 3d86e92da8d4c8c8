"""Detect hot keys and split their rows into contiguous slices of similar size.

Fixed time buckets are not enough: a burst, a stuck clock or mass resends can put most of a key's rows
in one bucket. Split points are sampled from the rows instead, as in range partitioning, so they follow
the data distribution and can even separate rows with the same timestamp. Split points affect only
the balance between tasks, never the results.

A row's *position* is its key hash followed by its `order` columns, which must be numeric, non-null
and jointly unique within a key. A split point is the position of a sampled row.
"""

import json
from collections import Counter
from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    get,
    lit,
    map_from_arrays,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from tapewatch.functions.evaluation import evaluate_once

SLICE = "_slice"
IS_HOT = "_is_hot"

# At most one row in this many is sampled, so keys with a low absolute row count are not split.
SAMPLE_EVERY = 512
# Number of sampled rows per shuffle partition. A key is hot if it would fill a partition
# on its own, and a slice fills a quarter of one.
SAMPLES_PER_PARTITION = 32
SAMPLES_PER_HOT_KEY = SAMPLES_PER_PARTITION
SAMPLES_PER_SLICE = SAMPLES_PER_PARTITION // 4
# Maximum number of rows collected to the driver, each holding only a few numbers.
MAX_SAMPLES = 2**18


def choose_split_points(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> list[tuple]:
    """Return ascending split points for the hot keys, or an empty list if none is hot. Runs one sampling job."""
    split_points = []
    for _, group in groupby(
        _sample_positions(df.select(_key_hash(keys), *order)), key=itemgetter(0)
    ):
        positions = list(group)
        if len(positions) >= SAMPLES_PER_HOT_KEY:
            split_points += positions[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
    return split_points


def estimate_slices_per_key(
    df: DataFrame, keys: Sequence[str], row_id: Column
) -> Column | None:
    """Return an expression for each key's estimated slice count in `df`, which is 1 unless the key is hot.

    `row_id` is a unique numeric row identifier. Runs one sampling job and returns None if no key is hot.
    """
    splits_per_key = Counter(
        point[0]
        for point in choose_split_points(
            df.withColumn("record_id", row_id), keys, ["record_id"]
        )
    )
    if not splits_per_key:
        return None
    # Cast so the hash is the same in another table whose key types have a different width.
    types = dict(df.dtypes)
    key_hash = _key_hash([col(key).cast(types[key]) for key in keys])
    split_counts = map_from_arrays(
        lit(list(splits_per_key)), lit(list(splits_per_key.values()))
    )
    # Spark map lookups are linear scans, so rule out cold keys with a set lookup first.
    return when(key_hash.isin(*splits_per_key), split_counts[key_hash] + 1).otherwise(1)


def with_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], split_points: list[tuple]
) -> DataFrame:
    """Add `IS_HOT` and `SLICE`, the number of split points at or before the row (null unless the key is hot).

    The binary search uses one projection per level, each yielding one bit of the slice number.
    A lambda would run outside whole-stage codegen and be about ten times slower.
    """
    position = struct(_key_hash(keys), *order)
    is_hot = _key_hash(keys).isin(sorted({point[0] for point in split_points}))
    df = df.withColumns({"_position": position, IS_HOT: is_hot, SLICE: when(is_hot, 0)})
    position_type = df.schema["_position"].dataType
    for level in reversed(range(len(split_points).bit_length())):
        midpoints = _constant_array(
            split_points[2**level - 1 :: 2 ** (level + 1)], position_type
        )
        in_upper_half = get(midpoints, SLICE) <= col("_position")
        df = df.withColumn(SLICE, col(SLICE) * 2 + when(in_upper_half, 1).otherwise(0))
    # Block predicate pushdown: a pushed-down filter would double in size at each level.
    return df.drop("_position").withColumn(SLICE, evaluate_once(col(SLICE)))


def _key_hash(keys: Sequence[str | Column]) -> Column:
    return xxhash64(lit(0), *keys).alias("key_hash")


def _sample_positions(positions: DataFrame) -> list[tuple]:
    """Collect a bounded uniform sample in one pass by keeping the minimum-hash row of each hash bucket."""
    num_partitions = int(
        positions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_size = min(num_partitions * SAMPLES_PER_PARTITION, MAX_SAMPLES)
    # Sampling on the id alone lets Spark filter the trades before parsing their timestamps.
    sample_key = (
        "record_id"
        if "record_id" in positions.columns
        else ", ".join(positions.columns)
    )
    sample = (
        positions.where(f"pmod(xxhash64({sample_key}), {SAMPLE_EVERY}) = 0")
        .selectExpr("struct(*) AS position", "xxhash64(*) AS draw")
        .groupBy(expr(f"pmod(xxhash64(draw), {sample_size})"))
        .agg(expr("min_by(position, draw) AS position"))
        .select("position.*")
    )
    return sorted(map(tuple, sample.collect()))


def _constant_array(positions: list[tuple], position_type: StructType) -> Column:
    """Build a constant array from one JSON literal, since thousands of separate literals are slow to plan."""
    as_json = json.dumps(
        [dict(zip(position_type.names, position)) for position in positions]
    )
    return from_json(lit(as_json), ArrayType(position_type))
