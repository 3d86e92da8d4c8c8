from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from tapewatch.llm.mixing import MixConfig, mix_documents, plan_mix
from tapewatch.llm.queries import rotating_weights
from tests.comparing import get_physical_plan, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    collect_sorted_rows,
    with_clashing_columns,
    split_words,
)


def make_sourced_documents(spark, rows):
    return with_clashing_columns(
        make_df(spark, "doc_id bigint, source string, text string", rows)
    )


def make_weights(spark, *rows):
    return make_df(spark, "source string, weight double", rows)


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 760, "b": 10, "c": 150, "empty": 0, None: 80}
    docs = make_sourced_documents(
        spark,
        [
            (doc_id, source, "w " * size)
            for doc_id, (source, size) in enumerate(sizes.items())
        ],
    )
    # With weights 1, 2, 3, 1, 2, "c" only reaches its cap after the excess from "b" and "empty" is redistributed.
    plan_df = plan_mix(docs, rotating_weights(docs))
    assert values(plan_df, "source_size", "target", "taken", by="doc_id") == [
        (760, 280.0, 0),
        (10, 30.0, 30),
        (150, 450.0, 450),
        (0, 0.0, 0),
        (80, 240.0, 240),
    ]


def test_takes_full_epochs_then_fills_remainder_in_sampling_key_order(
    spark, large_table_plans
):
    rng = Random(9)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(rng, rng.randint(1, 60)) for _ in range(900)],
    ]
    docs = make_sourced_documents(
        spark,
        [(doc_id, rng.choice("hhhhhab"), text) for doc_id, text in enumerate(texts)],
    )
    plan_df = plan_mix(
        docs,
        make_weights(spark, ("h", 2), ("a", 1), ("a", 0.5), ("b", 1)),
        MixConfig(quality=lit(1)),
    )
    rows_by_source = defaultdict(list)
    sampling_key = shiftrightunsigned(xxhash64(lit(0), "doc_id"), 12)
    for row in reversed(
        collect_sorted_rows(plan_df.withColumn("draw", sampling_key), "draw")
    ):
        assert row["size"] == len(split_words(texts[row["doc_id"]]))
        rows_by_source[row["source"]].append(row)

    for rows in rows_by_source.values():
        epochs, remainder = divmod(rows[0]["target"], sum(row["size"] for row in rows))
        for row in rows:
            assert row["taken"] == row["size"] * (
                epochs + (row["size"] / 2 < remainder)
            )
            remainder -= row["size"]
    assert [{row["copies"] for row in rows_by_source[source]} for source in "ha"] == [
        {0, 1},
        {1, 2},
    ]
    assert not any(
        operator in get_physical_plan(plan_df)
        for operator in ("Python", "Arrow", "Pandas")
    )


def test_samples_documents_in_proportion_to_quality(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'s' AS source", "array(1, 4, NULL)[id % 3] AS merit"
    )
    config = MixConfig(budget_share=0.02, size=lit(1), quality=col("merit"))
    counts_by_quality = Counter(
        values(mix_documents(docs, make_weights(spark, ("s", 1)), config), "merit")
    )
    assert counts_by_quality.total() == 600
    assert counts_by_quality[4] / counts_by_quality.total() == pytest.approx(
        0.8, abs=0.05
    )
    assert None not in counts_by_quality


def test_mix_replicates_rows_as_planned_regardless_of_partitioning(spark):
    rows = [
        (doc_id, ("big", "big", "big", None, "unlisted")[doc_id % 5], "a b, c")
        for doc_id in range(100)
    ]
    docs = make_sourced_documents(spark, [*rows, rows[3], (None, None, "no id")])
    weights_df = make_weights(
        spark, ("big", 1), (None, 1), ("absent", 5), ("unlisted", None)
    )
    planned_copies = Counter()
    for row in collect_sorted_rows(plan_mix(docs, weights_df)):
        planned_copies[row["doc_id"]] += row["copies"]
    mixed_df = mix_documents(docs.repartition(7), weights_df)
    assert mixed_df.schema == docs.schema
    assert Counter(values(mixed_df, "doc_id")) == planned_copies
    assert set(values(mixed_df, "source")) == {"big", None}


@pytest.mark.parametrize("rows", [[], [(0, "a", None), (1, None, "")]])
def test_input_without_words_has_zero_budget(spark, rows):
    docs = make_sourced_documents(spark, rows)
    assert values(plan_mix(docs, rotating_weights(docs)), "target", "taken") == [
        (0.0, 0)
    ] * len(rows)
