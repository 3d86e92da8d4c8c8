"""Spark helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapewatch.llm.ragged import start_offsets
from tapewatch.sources.scratch import materialize

# Approximate bytes of text a task processes at a time. Longer documents are processed whole.
CHUNK_BYTES = 2**21

# Maximum number of 64-bit words in the id bitmap that `join_by_id` broadcasts.
ID_BITMAP_WORDS = 2**20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, superseding: DataFrame | None = None) -> DataFrame:
    """Write `df` to shared scratch storage, clean up its shuffle files, and return a scan of the result.

    By default, Spark keeps shuffle files until garbage collection runs, so a long job would need
    disk space for all its stages at once. Shuffle cleanup is enabled for this write only.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df, superseding)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `CHUNK_BYTES` of `text` each."""
    for batch in batches:
        chunk_ids = (
            start_offsets(pc.binary_length(batch["text"]).to_numpy()) // CHUNK_BYTES
        )
        chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame, step: Callable[[pa.RecordBatch], Sequence], ddl: str
) -> DataFrame:
    """Apply `sanitize_text` to `text`, then run `step` on each chunk. `step` must return the columns in `ddl`."""
    schema = arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            yield to_record_batch(step(chunk), schema)

    return df.withColumn("text", sanitize_text("text")).mapInArrow(process_batches, ddl)


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content_columns: Sequence[str] = ("text",)
) -> DataFrame:
    """Drop rows with a null id and keep one row per id.

    The retained row depends only on `content_columns`. If ids are already unique, as expected,
    this costs one scan of the id column and the full rows are not shuffled.
    """
    df = df.where(col(id_column).isNotNull())
    if df.groupBy(id_column).count().where("count > 1").isEmpty():
        return df
    selected_row = max_by(struct("*"), xxhash64(*content_columns)).alias("row")
    return df.groupBy(id_column).agg(selected_row).select("row.*")


def join_by_id(texts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Inner join on doc_id, optimised for the case where few `texts` have a match in `lookup`.

    The lookup ids are hashed into a fixed-size bitmap that filters out most unmatched texts before
    the shuffle. If there are enough ids to saturate the bitmap, this degrades to a regular join.
    """
    word_expr = f"pmod(xxhash64(bigint(doc_id)), {ID_BITMAP_WORDS})"
    bit_expr = "shiftleft(1L, hash(bigint(doc_id)))"
    bitmap = lookup.groupBy(expr(word_expr).alias("_word")).agg(
        expr(f"bit_or({bit_expr}) AS _bits")
    )
    candidates = texts.join(
        broadcast(bitmap),
        expr(f"{word_expr} = _word AND _bits & {bit_expr} <> 0"),
        "left_semi",
    )
    return candidates.join(lookup, "doc_id")


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose doc_id is not in `excluded`, preserving all columns."""
    ids = store(excluded.select("doc_id"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_anti")
