"""Tests for linking within blocks, using synthetic numeric texts that link when at most MAX_DISTANCE apart."""

from random import Random

import numpy as np
import pyarrow as pa

from tapewatch.llm.linking import Linked, find_components_in_blocks
from tests.comparing import values
from tests.llm.corpus import brute_force_clusters, make_df

MEMBERS_SCHEMA = "node bigint, copies bigint, text string, blocks array<bigint>"
MAX_DISTANCE = 10


def make_distance_predicate(comparisons) -> Linked:
    def filter_candidates(texts: pa.Array, candidates: np.ndarray) -> np.ndarray:
        comparisons.add(int(candidates.sum()))
        numbers = texts.cast(pa.int64()).to_numpy()
        return candidates & (np.abs(numbers[:, None] - numbers) <= MAX_DISTANCE)

    return filter_candidates


def test_large_block_preserves_bridge_edges(spark, tiny_parts, large_table_plans):
    rng = Random(6)
    first_clique = [0] * 90
    second_clique = [5_000] * 40
    chain = range(MAX_DISTANCE, 30 * MAX_DISTANCE, MAX_DISTANCE)
    singletons = range(10_000, 11_000, 50)
    numbers = [*first_clique, *second_clique, *chain, *singletons]
    rng.shuffle(numbers)
    members = {
        node: (number, rng.choice([[1], [1, 2], [1, 2], [2, 3]]))
        for node, number in enumerate(numbers)
    }
    clusters = brute_force_clusters(
        members,
        lambda left, right: abs(left[0] - right[0]) <= MAX_DISTANCE
        and {*left[1]} & {*right[1]},
    )

    members_df = make_df(
        spark,
        MEMBERS_SCHEMA,
        [(node, 1, str(number), blocks) for node, (number, blocks) in members.items()],
    )
    components_df = find_components_in_blocks(
        members_df, make_distance_predicate(spark.sparkContext.accumulator(0))
    )
    expected = {
        node: component_id
        for node, (num_links, component_id) in clusters.items()
        if num_links
    }
    assert dict(values(components_df, "node", "component")) == expected


def test_near_duplicate_cluster_has_bounded_comparisons_per_node(spark, tiny_parts):
    size = 1_200
    comparisons = spark.sparkContext.accumulator(0)
    near_duplicates = [(node, 1, str(node % MAX_DISTANCE), [1]) for node in range(size)]
    components_df = find_components_in_blocks(
        make_df(spark, MEMBERS_SCHEMA, [*near_duplicates, (size, 1, "999", [1])]),
        make_distance_predicate(comparisons),
    )
    assert dict(values(components_df, "node", "component")) == dict.fromkeys(
        range(size), 0
    )
    assert size <= comparisons.value < 40 * size
