"""Tests for the predefined corpus queries, run against the sample tables."""

from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tapewatch.llm import queries, statements
from tests.comparing import assert_same_rows, plans_run, values
from tests.llm.corpus import collect_sorted_rows, build_shingles, split_words

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def read_column_by_id(data_dir: str, table: str, column: str) -> dict:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table.column(0).to_pylist(), arrow_table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return read_column_by_id(sample_dir, "documents", "text")


@pytest.mark.parametrize(
    ("similar", "statement", "table"),
    [
        (queries.similar_documents, statements.SIMILAR_DOCUMENTS, "documents"),
        (queries.similar_embeddings, statements.SIMILAR_EMBEDDINGS, "embeddings"),
    ],
    ids=["documents", "embeddings"],
)
def test_similarity_queries_match_reference_sql(
    spark, sample_dir, similar, statement, table
):
    with duckdb.connect() as connection, plans_run(spark) as plans:
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        assert_same_rows(
            similar(spark, sample_dir), connection.sql(statement).to_arrow_table()
        )
    assert not [
        operator
        for plan in plans
        for operator in UNSCALABLE_OPERATORS
        if operator in plan
    ]


def test_detects_all_shared_passages_without_false_positives(spark, sample_dir, texts):
    def find_docs_with_shared_shingles(size: int) -> set[int]:
        words_by_doc = {
            doc_id: words
            for doc_id, text in texts.items()
            if len(words := split_words(text)) >= size
        }
        hashes_by_doc = {
            doc_id: set(map(hash, build_shingles(words, size)))
            for doc_id, words in words_by_doc.items()
        }
        doc_frequency = Counter(
            shingle_hash for hashes in hashes_by_doc.values() for shingle_hash in hashes
        )
        return {
            doc_id
            for doc_id, hashes in hashes_by_doc.items()
            if any(doc_frequency[shingle_hash] > 1 for shingle_hash in hashes)
        }

    def has_repeated_shingles(words: list[str]) -> bool:
        return len(build_shingles(words, 5)) < len(words) - 4

    flagged_ids = set(
        values(
            queries.repeated_passages(spark, sample_dir).where("repeated_words > 0"),
            "doc_id",
        )
    )
    assert set() < find_docs_with_shared_shingles(50) <= flagged_ids
    assert all(
        has_repeated_shingles(split_words(texts[doc_id]))
        for doc_id in flagged_ids - find_docs_with_shared_shingles(10)
    )


def test_quality_model_is_accurate_on_held_out_labels(spark, sample_dir):
    labels = read_column_by_id(sample_dir, "labels", "quality")
    scores_df = queries.quality_scores(spark, sample_dir).where("held_out")
    scores_and_labels = [
        (row["score"], labels[row["doc_id"]])
        for row in collect_sorted_rows(scores_df)
        if row["doc_id"] in labels
    ]
    y_prob, y_true = np.array(scores_and_labels).T
    assert ((y_prob >= 0.5) == y_true).mean() >= 0.95
    assert ((y_prob - y_true) ** 2).mean() <= y_true.var() / 3


def test_flags_exactly_the_documents_containing_benchmark_items(
    spark, sample_dir, texts
):
    items = [
        item.casefold()
        for item in read_column_by_id(sample_dir, "benchmark", "text").values()
    ]
    expected_ids = sorted(
        doc_id
        for doc_id, text in texts.items()
        if any(item in text.casefold() for item in items)
    )
    assert expected_ids
    assert (
        values(
            queries.benchmark_contamination(spark, sample_dir).where("contaminated"),
            "doc_id",
        )
        == expected_ids
    )


def test_source_mix_plans_contain_no_python_operators(spark, small_sample_dir):
    with plans_run(spark) as plans:
        assert collect_sorted_rows(queries.source_mix(spark, small_sample_dir))
    assert not [
        operator
        for plan in plans
        for operator in ("Python", "Arrow", "Pandas", "RDD")
        if operator in plan
    ]


def test_paragraph_token_counts_match_token_files(spark, small_sample_dir):
    counts_df = (
        queries.paragraph_token_counts(spark, small_sample_dir)
        .groupBy("doc_id")
        .sum("n_tokens")
    )
    written_df = queries.token_stream(spark, small_sample_dir).selectExpr(
        "doc_id", "n_tokens - 1 AS n_tokens"
    )
    assert_same_rows(counts_df.toDF(*written_df.columns), written_df)
