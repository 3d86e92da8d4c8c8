from random import Random

import pytest

from tapewatch.llm.quality import drop_low_quality, score_quality, train_quality_model
from tests.comparing import get_physical_plan, values
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, make_df, generate_words

VOCABULARY = generate_words(Random(10), 300)


def text_of(number: int, words: int = 120) -> str:
    """Generate synthetic prose if `number` is odd, or low-quality text from the same vocabulary if it is even."""
    sampled_words = Random(number).choices(VOCABULARY, k=words)
    if number % 2:
        return " ".join(sampled_words)
    return (
        " | ".join(sampled_words) if number % 4 else "!! ".join(sampled_words).upper()
    )


def make_labels(spark, rows):
    return make_df(spark, "doc_id bigint, quality int", rows)


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents(
        spark,
        map(text_of, range(300)),
        [(None, text_of(1)), (1, text_of(1)), (300, None)],
    )


@pytest.fixture(scope="module")
def known(spark):
    return make_labels(
        spark,
        [
            *[(n, n % 2) for n in range(200)],
            (200, None),
            (202, 7),
            (None, 0),
            (300, 0),
            (999, 1),
        ],
    )


@pytest.fixture(scope="module")
def model(docs, known):
    return train_quality_model(docs, known)


def test_classifies_unlabelled_documents_without_shuffle(docs, model):
    filtered_df = drop_low_quality(docs.where("doc_id BETWEEN 200 AND 299"), model)
    assert filtered_df.schema == docs.schema
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert values(filtered_df, "doc_id") == list(range(201, 300, 2))


def test_scores_are_probabilities_and_use_full_text(spark, model):
    text_with_low_quality_suffix = text_of(1, 2000) + text_of(4, 30_000)
    scored_df = score_quality(
        make_documents(spark, [*EDGE_CASE_TEXTS, text_with_low_quality_suffix]), model
    )
    scores = values(scored_df, "score", "predicted", by="doc_id")
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for score, predicted in scores
    )
    assert scores[:2] == [(model.good_share, 1)] * 2
    assert scores[-1][1] == 0


def test_training_sample_is_bounded_and_independent_of_partitioning(docs, known, model):
    assert train_quality_model(docs.repartition(5), known.repartition(3)) == model
    assert train_quality_model(docs, known, sample_rows=1).good_share in (1 / 3, 2 / 3)


@pytest.mark.parametrize(
    ("rows", "predicted"), [([], 1), ([(1, 1)], 1), ([(0, 0), (2, 0)], 0)]
)
def test_prediction_is_constant_when_a_class_is_missing(spark, docs, rows, predicted):
    model = train_quality_model(docs, make_labels(spark, rows))
    assert set(values(score_quality(docs, model), "predicted")) == {predicted}


def test_empty_input_returns_no_rows(spark, known):
    empty_df = make_documents(spark, [])
    assert score_quality(empty_df, train_quality_model(empty_df, known)).isEmpty()
