from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tapewatch.llm.queries import END_OF_DOCUMENT_ID
from tapewatch.llm.steps import store
from tapewatch.llm.token_files import read_token_files
from tests.comparing import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_df,
    collect_sorted_rows,
    with_clashing_columns,
)
from tests.llm.test_quality import text_of

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
GOOD_DOC_IDS = range(1, 120, 2)
COPY, NEAR_COPY, LEAK = 201, 203, 205


def write_folder(spark, data_dir, doc_rows: list[tuple]) -> str:
    tables = {
        "documents": with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, doc_rows)),
        "labels": make_df(
            spark,
            "doc_id bigint, quality int",
            [(doc_id, doc_id % 2) for doc_id in range(120)],
        ),
        "benchmark": make_df(
            spark, "item_id bigint, text string", [(0, text_of(999, 20))]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(
    spark, tokenizer, tmp_path, monkeypatch
):
    texts = {doc_id: text_of(doc_id) for doc_id in range(120)}
    texts |= {
        COPY: texts[1],
        NEAR_COPY: replace_random_words(Random(13), texts[3], 1),
        LEAK: f"{text_of(LEAK)} {text_of(999, 20)}",
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, start=300))
    rows = [
        (doc_id, text, "large" if doc_id % 3 else None)
        for doc_id, text in texts.items()
    ]
    data_dir = write_folder(
        spark, tmp_path, [*rows, rows[5], (None, text_of(7777), "large")]
    )

    stage_outputs = []

    def store_spy(df, superseding):
        stored_df = store(df, superseding)
        stage_outputs.append((stored_df.columns, Counter(values(stored_df, "doc_id"))))
        return stored_df

    monkeypatch.setattr(corpus_pipeline, "store", store_spy)
    corpus_pipeline.run(spark, data_dir, str(tmp_path / "tokens"))
    columns, (quality_filtered, deduplicated, decontaminated, mixed, written) = zip(
        *stage_outputs
    )

    def exclude_edge_case_ids(id_counts: Counter) -> set[int]:
        return id_counts.keys() & range(300)

    assert (
        columns[:-1]
        == (spark.read.parquet(f"{data_dir}/documents.parquet").columns,) * 4
    )
    assert exclude_edge_case_ids(quality_filtered) == {
        *GOOD_DOC_IDS,
        COPY,
        NEAR_COPY,
        LEAK,
    }
    assert (exclude_edge_case_ids(deduplicated), max(deduplicated.values())) == (
        {*GOOD_DOC_IDS, LEAK},
        1,
    )
    assert decontaminated == deduplicated - Counter([LEAK])
    assert mixed.keys() < decontaminated.keys() and max(mixed.values()) > 1
    assert written == mixed
    for row in collect_sorted_rows(read_token_files(spark, str(tmp_path / "tokens"))):
        assert row["ids"] == [
            *tokenizer.encode(texts[row["doc_id"]] or "").ids,
            END_OF_DOCUMENT_ID,
        ]


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_input_without_words_returns_empty_token_stream(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, write_folder(spark, tmp_path, rows)).isEmpty()
