"""Tests for counting links in cliques of synthetic near-duplicates without pairwise comparison."""

from fractions import Fraction
from itertools import combinations, compress
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tapewatch.llm.cliques import close_to_centres, find_jaccard_cliques
from tapewatch.llm.linking import compare_in_blocks, filter_by_jaccard
from tapewatch.llm.ragged import Ragged
from tapewatch.llm.shingles import Words
from tapewatch.plans.graphs import connected_components
from tests.comparing import values
from tests.llm.corpus import (
    brute_force_clusters,
    replace_random_words,
    make_df,
    generate_text,
    split_words,
)
from tests.llm.test_linking import MEMBERS_SCHEMA

LIMIT = Fraction(4, 5)


def make_ragged(sets: list[set[int]]) -> Ragged:
    return Ragged(
        np.array([value for row in sets for value in row]),
        np.array([len(row) for row in sets]),
    )


def is_similar(left: set, right: set, threshold: Fraction = LIMIT) -> bool:
    return len(left & right) >= threshold * len(left | right)


def cluster_and_count_comparisons(
    spark, members: list[tuple], threshold: Fraction = LIMIT
) -> tuple[dict, int]:
    """Cluster by word-set similarity; return (link count, component) per linked node and the comparison count."""
    comparisons = spark.sparkContext.accumulator(0)

    def to_word_sets(texts: pa.Array) -> Ragged:
        return Words.exact(texts).shingles(1).as_sets()

    def filter_candidates(texts: pa.Array, candidates: np.ndarray) -> np.ndarray:
        comparisons.add(int(candidates.sum()))
        return filter_by_jaccard(to_word_sets(texts), candidates, threshold)

    members_df = make_df(spark, MEMBERS_SCHEMA, members)
    link_counts_df = compare_in_blocks(
        members_df,
        filter_candidates,
        lambda large_blocks: find_jaccard_cliques(
            large_blocks, to_word_sets, threshold
        ),
    )
    clusters = (
        link_counts_df.groupBy("node")
        .sum("links")
        .join(connected_components(link_counts_df), "node")
        .collect()
    )
    return {
        node: (num_links, component_id) for node, num_links, component_id in clusters
    }, comparisons.value


@pytest.mark.parametrize(
    "limit", [Fraction(1, 3), Fraction(3, 5), Fraction(4, 5), Fraction(1)]
)
def test_sets_close_to_centre_are_pairwise_similar(limit):
    sets = [
        set(subset) for size in range(1, 11) for subset in combinations(range(10), size)
    ]
    centre = set(range(8))
    close_sets = list(
        compress(
            sets,
            close_to_centres(
                make_ragged(sets), make_ragged([centre] * len(sets)), limit
            ),
        )
    )
    assert centre in close_sets
    assert all(
        is_similar(left, right, limit) for left, right in combinations(close_sets, 2)
    )


def test_clique_members_are_only_compared_with_non_members(spark, tiny_parts):
    rng, size = Random(14), 600
    original = generate_text(rng, 100)
    near_duplicates = [
        (node, 2, replace_random_words(rng, original, 3), [1]) for node in range(size)
    ]
    clusters, comparisons = cluster_and_count_comparisons(
        spark, [*near_duplicates, (size, 1, generate_text(rng, 100), [1])]
    )
    assert clusters == dict.fromkeys(range(size), (2 * (size - 1), 0))
    assert comparisons == size


def test_pairs_in_cliques_and_multiple_blocks_are_counted_once(spark, tiny_parts):
    rng = Random(15)
    text_a = generate_text(rng, 60)
    text_b = generate_text(rng, 60)
    texts = [
        replace_random_words(rng, text_a if node % 4 else text_b, rng.randint(0, 7))
        for node in range(160)
    ]
    members = [
        (
            node,
            1,
            text,
            [
                node % 9,
                *rng.choice(
                    [[10], [10, 11], [11, 12]] if node % 4 else [[10, 13], [13]]
                ),
            ],
        )
        for node, text in enumerate(texts)
    ]
    words_and_blocks = {
        node: ({*split_words(text)}, {*blocks}) for node, _, text, blocks in members
    }
    expected = brute_force_clusters(
        words_and_blocks,
        lambda left, right: left[1] & right[1] and is_similar(left[0], right[0]),
    )
    clusters, _ = cluster_and_count_comparisons(spark, members)
    assert clusters == {
        node: cluster for node, cluster in expected.items() if cluster[0]
    }
