from collections import Counter
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import col

from tapewatch.llm.token_counts import attribute_tokens, concat_text_fields
from tests.comparing import get_physical_plan, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    generate_text,
    collect_sorted_rows,
)

SECTIONED_DOCUMENTS_SCHEMA = "doc_id bigint, text string, parts array<struct<name: string, start: int, end: int>>"


def find_token_section(
    token_span: tuple[int, int], spans: list[tuple], rule: str
) -> int | None:
    overlaps = {
        index: min(token_span[1], end) - max(token_span[0], start)
        for index, (_, start, end) in enumerate(spans)
    }
    overlapping = sorted(
        (index for index, overlap in overlaps.items() if overlap > 0),
        key=lambda i: spans[i][1],
    )
    if not overlapping:
        return None
    return {
        "first": overlapping[0],
        "last": overlapping[-1],
        "largest_overlap": max(overlapping, key=overlaps.get),
    }[rule]


@pytest.mark.parametrize("rule", ["largest_overlap", "first", "last"])
def test_tokens_are_attributed_to_sections_by_rule(spark, encoder, tokenizer, rule):
    rng, rows, expected = Random(6), [], Counter()
    for doc_id in range(40):
        text = f"international understanding \U0001f600 {generate_text(rng, 8)}"
        boundaries = sorted(rng.choices(range(len(text) + 1), k=20))
        spans = [
            ("part", start, end)
            for start, end in rng.sample(list(pairwise(boundaries)), 15)
        ]
        rows.append((doc_id, text, spans))
        expected.update(
            (doc_id, find_token_section(token_span, spans, rule))
            for token_span in tokenizer.encode(text).offsets
        )
    count_rows = collect_sorted_rows(
        attribute_tokens(
            make_df(spark, SECTIONED_DOCUMENTS_SCHEMA, rows),
            encoder,
            col("parts"),
            rule,
        )
    )
    assert (
        Counter(
            {(row["doc_id"], row["section"]): row["n_tokens"] for row in count_rows}
        )
        == expected
    )
    assert any(row["n_crossing"] for row in count_rows)


def test_paragraph_counts_sum_to_document_total_without_shuffle(
    spark, encoder, tokenizer
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\n\nb\n",
        "\n".join(generate_text(Random(seed), 30) for seed in range(700)),
    ]
    counts_df = attribute_tokens(
        make_documents(spark, texts, [(None, "a\nb"), (3, "again")]), encoder
    )
    totals = Counter()
    for row in collect_sorted_rows(counts_df):
        totals[row["doc_id"]] += row["n_tokens"]
    expected_totals = Counter(
        {doc_id: len(tokenizer.encode(text or "")) for doc_id, text in enumerate(texts)}
    )
    assert totals == expected_totals + Counter({None: 3, 3: 1})
    assert totals.keys() == {None, *expected_totals}
    assert "Exchange" not in get_physical_plan(counts_df)


def test_invalid_and_overlapping_sections_are_clipped(spark, encoder):
    spans = [
        ("rest", 3, None),
        None,
        ("head", None, 7),
        ("backwards", 9, 2),
        ("beyond", 50, 60),
    ]
    docs_df = make_df(
        spark,
        SECTIONED_DOCUMENTS_SCHEMA,
        [(0, "one two three", spans), (1, "one two", None), (2, None, [])],
    )
    count_rows = collect_sorted_rows(
        attribute_tokens(docs_df, encoder, col("parts")), "doc_id", "section"
    )
    assert [
        (row["name"], row["start"], row["end"], row["n_tokens"]) for row in count_rows
    ] == [
        ("rest", 7, 13, 1),
        ("head", 0, 7, 2),
        ("backwards", 9, 9, 0),
        ("beyond", 13, 13, 0),
        (None, None, None, 2),
        (None, None, None, 0),
    ]


def test_text_fields_are_concatenated_into_one_document(spark, encoder):
    fields_df = make_df(
        spark,
        "doc_id bigint, title string, note string, body string",
        [(0, "A title", None, "the body")],
    )
    counts_df = attribute_tokens(
        concat_text_fields(fields_df, ["title", "note", "body"], " "),
        encoder,
        col("sections"),
    )
    assert values(counts_df, "name", "n_tokens", "n_crossing", by="section") == [
        (None, 1, 0),
        ("title", 2, 0),
        ("note", 0, 0),
        ("body", 2, 1),
    ]


def test_empty_input_returns_no_rows(spark, encoder):
    assert attribute_tokens(make_documents(spark, []), encoder).isEmpty()
