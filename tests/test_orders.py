"""Test orders, the order book and layering against hand-computed results."""

import math
from random import Random
from tapewatch.plans.intervals import find_max_covering_interval
from tapewatch.schema import ORDER_EVENTS
from tests.building import table
from tests.comparing import values

SECONDS_PER_DAY = 86_400


def test_max_covering_interval_is_found_across_buckets(spark, tiny_slices):
    rng = Random(4)
    intervals = [
        (start, start + rng.choice([1, 2, 7, 16, 50]), rng.random())
        for start in range(0, 300, 7)
    ]
    schema = {"first": "bigint", "end": "bigint", "value": "double"}
    df = table(
        spark, schema, [dict(zip(schema, interval)) for interval in intervals]
    ).selectExpr("*", "0 AS key")
    values_by_position = {
        pos: [value for start, end, value in intervals if start <= pos < end]
        for pos in range(400)
    }
    expected = [
        (pos, max(candidates))
        for pos, candidates in values_by_position.items()
        if candidates
    ]
    assert (
        values(find_max_covering_interval(df, ["key"], ["value"]), "position", "value")
        == expected
    )
