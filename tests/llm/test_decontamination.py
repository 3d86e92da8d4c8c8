from random import Random

import numpy as np
import pytest
import xxhash

from tapewatch.llm import decontamination
from tapewatch.llm.decontamination import (
    HammingIndex,
    MatchRules,
    contamination_report,
    drop_contaminated,
    find_benchmark_items,
)
from tests.comparing import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    make_df,
    generate_text,
    build_shingles,
    with_clashing_columns,
)


def make_benchmark(spark, texts):
    return with_clashing_columns(
        make_df(spark, "item_id bigint, text string", enumerate(texts))
    )


def simhash(words: list[str]) -> np.ndarray:
    hashes = np.array(
        [xxhash.xxh3_64_intdigest(word.encode()) for word in words], np.uint64
    )
    return 2 * (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).sum(
        axis=0
    ) > len(words)


def find_best_window(
    doc_words: list[str], item_words: list[str], rules: MatchRules
) -> tuple | None:
    """Return (similarity, start, end) for the most similar window that satisfies `rules`, or None."""
    if len(item_words) < rules.shingle_words:
        return (1.0, 0, len(item_words)) if doc_words == item_words else None
    matches = []
    for start in range(max(len(doc_words) - len(item_words), 0) + 1):
        window = doc_words[start : start + len(item_words)]
        window_shingles, item_shingles = build_shingles(
            window, rules.shingle_words
        ), build_shingles(item_words, rules.shingle_words)
        intersection_weight, union_weight = (
            sum(len("".join(shingle)) for shingle in shingles)
            for shingles in (
                window_shingles & item_shingles,
                window_shingles | item_shingles,
            )
        )
        if (
            intersection_weight / union_weight >= rules.threshold
            and (simhash(window) != simhash(item_words)).sum() <= rules.radius
        ):
            matches.append(
                (intersection_weight / union_weight, start, start + len(window))
            )
    return max(matches, key=lambda match: match[0], default=None)


@pytest.mark.parametrize("radius", [0, 4, 14, 23])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 60, np.uint64)
    noise = np.packbits(rng.random((3000, 64)) < rng.random((3000, 1)) / 2).view(
        np.uint64
    )
    queries = rng.choice(fingerprints, 3000) ^ noise
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(HammingIndex(fingerprints, radius).search(queries), expected)


def test_find_benchmark_items_matches_brute_force_window_search(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", 4)
    rng, rules = Random(11), MatchRules()
    items = [
        *[generate_text(rng, length) for length in (2, 3, 14, 14, 30, 59)],
        "la " * 9 + "di da",
    ]
    texts = [item.rpartition(" ")[0] for item in items] + items
    for _ in range(120):
        injected_items = [
            replace_random_words(rng, item, rng.randint(0, 4))
            for item in rng.sample(items, 2)
        ]
        texts.append(
            " ".join(
                [
                    generate_text(rng, rng.randint(0, 9)),
                    *injected_items,
                    generate_text(rng, rng.randint(0, 9)),
                ]
            )
        )

    def normalize_and_split(text: str) -> list[str]:
        return text.replace("é", "e").split()

    expected = [
        (doc_id, item_id, *window)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (
            window := find_best_window(
                normalize_and_split(text), normalize_and_split(item), rules
            )
        )
    ]
    matches_df = find_benchmark_items(
        make_documents(spark, texts), make_benchmark(spark, items), rules
    )
    assert values(matches_df, *matches_df.columns) == expected
    assert sum(similarity < 1 for _, _, similarity, _, _ in expected) > 30


def test_detects_reformatted_items_and_keeps_clean_documents(spark):
    rng = Random(12)
    item = "Which of the été's three rivers runs north, and why does it freeze first?"
    reformatted = item.upper().replace(" ", " |\n").replace("?", "!!")
    texts = [
        f"{generate_text(rng, 40_000)} {item}",
        reformatted,
        *EDGE_CASE_TEXTS,
        "Which of the rivers runs north?",
    ]
    docs = make_documents(spark, texts, [(1, "same id"), (None, "no id")])
    benchmark_df = make_benchmark(spark, [item, None, "", item])

    report_df = contamination_report(docs, benchmark_df)
    assert values(report_df.where("contaminated"), *report_df.columns) == [
        (n, True, 2, [0, 3], 1.0) for n in (0, 1)
    ]
    assert report_df.count() == len(texts) + 1
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.schema == docs.schema
    assert values(clean_df, "doc_id") == [None, *range(2, len(texts))]


@pytest.mark.parametrize(
    ("texts", "items"), [([], ["a b c"]), (["a b c"], []), ([None, ""], [None, "?"])]
)
def test_input_without_words_has_no_matches(spark, texts, items):
    report_df = contamination_report(
        make_documents(spark, texts), make_benchmark(spark, items)
    )
    assert values(report_df, "contaminated", "item_ids", by="doc_id") == [
        (False, [])
    ] * len(texts)
