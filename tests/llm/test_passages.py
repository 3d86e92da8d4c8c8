from random import Random

import pytest

from tapewatch.llm.passages import Banding, PassageRules, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_clusters,
    make_documents,
    replace_random_words,
    generate_text,
    collect_sorted_rows,
    build_shingles,
    split_words,
)


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.995), (0.5, 0.9), (0.95, 0.9999), (1, 0.99)]
)
def test_tuned_banding_meets_target_recall(threshold, recall):
    banding = Banding.tuned(threshold, recall)
    assert 1 - (1 - threshold**banding.rows) ** banding.bands >= recall
    assert banding.bands * banding.rows <= 80


def test_keeps_only_first_paragraph_per_cluster(spark, tiny_parts, large_table_plans):
    rng = Random(3)
    originals = [generate_text(rng, length) for length in (20, 45, 90, 90, 200)]
    paragraphs = [
        replace_random_words(rng, rng.choice(originals), rng.randint(0, 3))
        for _ in range(240)
    ]
    shingle_sets = {
        index: build_shingles(split_words(paragraph), 5)
        for index, paragraph in enumerate(paragraphs)
    }
    clusters = brute_force_clusters(
        shingle_sets, lambda left, right: 5 * len(left & right) >= 4 * len(left | right)
    )

    indices_by_doc = [range(start, start + 3) for start in range(0, len(paragraphs), 3)]
    docs = make_documents(
        spark,
        [
            "\n".join(paragraphs[index] for index in indices)
            for indices in indices_by_doc
        ],
    )
    paragraph_only_rules = PassageRules(passage_words=10**6)
    remaining = [
        row["text"].splitlines()
        for row in collect_sorted_rows(
            remove_repeated_passages(docs, paragraph_only_rules)
        )
    ]
    assert remaining == [
        [paragraphs[n] for n in indices if clusters[n][1] == n]
        for indices in indices_by_doc
    ]


def test_removes_duplicate_passages_within_paragraphs_and_preserves_clean_texts(spark):
    rng = Random(4)
    passage = generate_text(rng, 51)
    variants = [
        passage,
        passage,
        passage.replace(" ", "\n"),
        passage.replace("a", "A").replace(" ", "  "),
    ]
    texts_with_passage = [
        f"{generate_text(rng, 70)} {variant} {generate_text(rng, 70)}"
        for variant in variants
    ]
    texts_with_passage.append(f"{generate_text(rng, 40_000)} {passage}")
    clean_texts = [
        *EDGE_CASE_TEXTS,
        *[f"a short shared line\n{generate_text(rng, 80)}" for _ in range(5)],
    ]
    texts = [*texts_with_passage, *clean_texts]
    rows = collect_sorted_rows(
        remove_repeated_passages(
            make_documents(spark, texts, [(0, texts[0]), (None, passage)])
        )
    )

    assert [row["n_words"] for row in rows] == [
        len(split_words(text)) for text in texts
    ]
    assert [row["repeated_words"] for row in rows] == [
        51 if text in texts_with_passage else 0 for text in texts
    ]
    assert [row["text"] for row in rows if not row["removed_words"]] == [
        texts_with_passage[0],
        *clean_texts,
    ]
    for text, row in zip(texts_with_passage[1:], rows[1:]):
        [span] = row["removed"]
        removed_words = split_words(text[span["start"] : span["end"]])
        assert row["text"] == text[: span["start"]] + text[span["end"] :]
        assert " ".join(removed_words) == passage
        assert len(removed_words) == row["removed_words"]


@pytest.mark.parametrize(("passage_words", "window_words"), [(50, 32), (12, 3)])
def test_overlapping_duplicate_passages_are_fully_removed(
    spark, large_table_plans, passage_words, window_words
):
    rng = Random(5)
    source_words = generate_text(rng, 20 * passage_words).split()

    def sample_excerpt() -> str:
        start = rng.randrange(len(source_words))
        length = rng.randint(window_words, 2 * passage_words)
        return " ".join(
            [
                *source_words[start : start + length],
                generate_text(rng, rng.choice([0, 1, 40])),
            ]
        )

    texts = [
        " ".join(sample_excerpt() for _ in range(rng.randint(1, 3))) for _ in range(40)
    ]
    rules = PassageRules(
        min_paragraph_words=10**6,
        passage_words=passage_words,
        window_words=window_words,
    )
    rows = collect_sorted_rows(
        remove_repeated_passages(make_documents(spark, texts), rules)
    )

    def find_duplicate_positions(doc_id: int, size: int) -> set[int]:
        seen_shingles = set().union(
            *(build_shingles(split_words(text), size) for text in texts[:doc_id])
        )
        words = split_words(texts[doc_id])
        starts = [
            start
            for start in range(len(words) - size + 1)
            if tuple(words[start : start + size]) in seen_shingles
        ]
        return {position for start in starts for position in range(start, start + size)}

    assert (
        sum(
            bool(find_duplicate_positions(doc_id, passage_words))
            for doc_id in range(len(texts))
        )
        > 10
    )
    for doc_id, (text, row) in enumerate(zip(texts, rows)):
        spans = [
            range(
                *(
                    len(split_words(text[: span[boundary]]))
                    for boundary in ("start", "end")
                )
            )
            for span in row["removed"]
        ]
        assert (
            find_duplicate_positions(doc_id, passage_words)
            <= set().union(*spans)
            <= find_duplicate_positions(doc_id, window_words)
        )


def test_rejects_window_longer_than_passage():
    with pytest.raises(ValueError, match="does not fit"):
        PassageRules(passage_words=20, window_words=21)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_words_is_unchanged(spark, texts):
    assert [
        row["text"]
        for row in collect_sorted_rows(
            remove_repeated_passages(make_documents(spark, texts))
        )
    ] == texts
