"""Synthetic corpus generators and reference implementations for testing the operators."""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import combinations
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tapewatch.llm.steps import arrow_schema

# Inputs that commonly break text processing.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "One\x0bTWO",
    "\n\nÉté\u00a0été \U0001f600 漢字\n",
    "nul\x00inside",
    "x" * 5000,
)

# Column names the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "key",
    "label",
    "size",
    "count",
    "row",
    "node",
    "digest",
    "score",
    "copies",
    "document",
    "sections",
)


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    schema = arrow_schema(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], extra_rows: Iterable[tuple] = ()
) -> DataFrame:
    """Build documents from `texts` (IDs from 0) and the (ID, text) pairs in `extra_rows`, adding clashing columns."""
    return with_clashing_columns(
        make_df(spark, "doc_id bigint, text string", [*enumerate(texts), *extra_rows])
    )


def collect_sorted_rows(df: DataFrame, *sort_columns: str) -> list[dict]:
    return (
        df.toArrow()
        .sort_by([(name, "ascending") for name in sort_columns or df.columns[:1]])
        .to_pylist()
    )


def generate_words(rng: Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(ascii_lowercase + "é", k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def generate_text(rng: Random, num_words: int) -> str:
    return " ".join(generate_words(rng, num_words))


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Replace up to `num_edits` randomly chosen words with generated ones."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), min(num_edits, len(words))):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )


def build_shingles(words: Sequence[str], size: int) -> set[tuple]:
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    } - {()}


def brute_force_clusters[Item](
    items: Mapping[int, Item], is_linked: Callable[[Item, Item], bool]
) -> dict[int, tuple[int, int]]:
    """Compare all pairs and return each item's link count and the minimum ID in its connected component."""
    link_counts = dict.fromkeys(items, 0)
    components = {item_id: {item_id} for item_id in items}
    for left, right in combinations(items, 2):
        if is_linked(items[left], items[right]):
            link_counts[left] += 1
            link_counts[right] += 1
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {
        item_id: (link_counts[item_id], min(components[item_id])) for item_id in items
    }
