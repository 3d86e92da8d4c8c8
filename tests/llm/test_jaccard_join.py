from fractions import Fraction
from random import Random

import numpy as np
import pytest

from tapewatch.llm import linking
from tapewatch.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tests.comparing import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_clusters,
    make_documents,
    replace_random_words,
    generate_words,
    generate_text,
    collect_sorted_rows,
    build_shingles,
    split_words,
)


def make_edge_case_texts() -> list[str | None]:
    """Generate near-duplicates, incremental prefixes, shared boilerplate, and short texts with a small vocabulary."""
    rng = Random(1)
    original = generate_text(rng, 120)
    boilerplate = generate_text(rng, 60)
    prefix_words = generate_words(rng, 60)
    long_text = generate_text(rng, 30_000)
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[replace_random_words(rng, original, rng.randint(0, 4)) for _ in range(70)],
        *[" ".join(prefix_words[:length]) for length in range(1, 60)],
        *[
            f"{boilerplate} {generate_text(rng, rng.choice([1, 3, 8, 40]))}"
            for _ in range(30)
        ],
        *[" ".join(rng.choices("aAb", k=rng.randint(1, 14))) for _ in range(80)],
        long_text,
        replace_random_words(rng, long_text, 20),
        long_text[: len(long_text) // 2] + generate_text(rng, 15_000),
    ]


@pytest.mark.parametrize(
    ("size", "limit", "orders"), [(3, "0.9", 3), (5, "0.8", 2), (1, "0.5", 4)]
)
def test_links_and_components_match_brute_force(
    spark, tiny_parts, large_table_plans, size, limit, orders
):
    texts = make_edge_case_texts()
    shingle_sets = {
        doc_id: build_shingles(split_words(text), size)
        for doc_id, text in enumerate(texts)
    }

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and overlap >= Fraction(limit) * (
            len(left) + len(right) - overlap
        )

    expected = [
        (doc_id, len(shingle_sets[doc_id]), *cluster)
        for doc_id, cluster in brute_force_clusters(shingle_sets, is_similar).items()
    ]
    joined_df = jaccard_join(make_documents(spark, texts), size, float(limit), orders)
    assert (
        values(joined_df, "doc_id", "n_shingles", "n_links", "component_id") == expected
    )


def test_deduplication_keeps_lowest_id_per_brute_force_component(spark, tiny_parts):
    texts = make_edge_case_texts()
    shingle_sets = {
        doc_id: build_shingles(split_words(text), 5)
        for doc_id, text in enumerate(texts)
    }
    clusters = brute_force_clusters(
        shingle_sets,
        lambda left, right: 5 * len(left & right) >= 4 * len(left | right) > 0,
    )
    deduplicated_df = drop_near_duplicates(make_documents(spark, texts))
    assert values(deduplicated_df, "doc_id") == sorted(
        {component_id for _, component_id in clusters.values()}
    )


def test_deduplication_keeps_one_document_per_component_and_preserves_columns(spark):
    words = generate_words(Random(2), 14)
    full_text, at_threshold, below_threshold = (
        " ".join(words[:length]) for length in (14, 12, 10)
    )
    docs = make_documents(
        spark,
        [full_text, at_threshold, below_threshold, None, None],
        [(2, below_threshold), (None, "no id")],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert values(deduplicated_df, "doc_id") == [0, 2, 3, 4]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_words_has_no_links(spark, texts):
    assert collect_sorted_rows(jaccard_join(make_documents(spark, texts))) == [
        {"doc_id": doc_id, "n_shingles": 0, "n_links": 0, "component_id": doc_id}
        for doc_id in range(len(texts))
    ]


def test_large_block_uses_bounded_tiles_and_compares_each_pair_once(spark, tiny_parts):
    def accept_all_candidates(texts, candidates: np.ndarray) -> np.ndarray:
        if len(texts) > 50:
            raise MemoryError("a task holds too much of the block")
        return candidates

    members_df = spark.range(120).selectExpr(
        "id AS node", "2L AS copies", "'' AS text", "array(7L, 9L) AS blocks"
    )
    link_counts_df = linking.compare_in_blocks(members_df, accept_all_candidates)
    assert (
        values(
            link_counts_df.groupBy("node").sum("links").toDF("node", "links"), "links"
        )
        == [2 * 119] * 120
    )


@pytest.mark.parametrize(
    "arguments", [{"threshold": 0}, {"threshold": 1.1}, {"orders": 1}]
)
def test_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(ValueError):
        jaccard_join(make_documents(spark, []), **arguments)
