"""Write and read a corpus as a single stream of token ids in compressed binary blocks.

A token file directory contains two tables. Parquet is only the container format: it lets Spark
commit them on any file system, so retried tasks do not leave duplicate output.

``segments``  batches of complete documents. Each row has its `shard`, its token `offset` within that
              shard, the `doc_ids` and `lengths` of its documents, their token ids packed into
              `blocks` (see `tapewatch.llm.pfor`), and the `block_starts` within those bytes.
``shards``    the global `start` offset of each `shard`. This table is written last, so a directory
              without it is incomplete.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tapewatch.llm.encoding import Encoder
from tapewatch.llm.pfor import pack, unpack
from tapewatch.llm.ragged import Ragged, to_list_array
from tapewatch.llm.steps import (
    arrow_schema,
    to_record_batch,
    sanitize_text,
    text_chunks,
)
from tapewatch.plans.joins import join_on_keys

_SEGMENTS_SCHEMA = """shard int, offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>,
    block_starts array<int>, blocks binary"""
_SHARDS_SCHEMA = "shard int, start bigint, n_tokens bigint"

# Segments are about 1-2 MB each. Small row groups limit how many of them writers and readers hold in memory.
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**23),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame, path: str, encoder: Encoder, end_id: int, percentile: float = 90
) -> None:
    """Encode each document, append `end_id`, and write the token ids to a new directory, sorted by doc_id.

    Each block is packed at the bit width that fits `percentile` percent of its ids. Null or empty text
    produces only `end_id`, and long texts are not truncated. Every row is a document: null doc_ids sort
    first, and duplicate doc_ids are ordered deterministically by text hash. Other columns are ignored.
    Empty input produces an empty stream. Existing token files are never overwritten.
    """
    if not 0 < percentile <= 100:
        raise ValueError(
            f"a percentile lies above 0 and at most at 100, unlike {percentile}"
        )
    schema = arrow_schema(_SEGMENTS_SCHEMA)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, offset = TaskContext.get().partitionId(), 0
        for chunk in text_chunks(batches):
            tokens = encoder.ids(chunk["text"])
            ids = np.insert(tokens.values, np.cumsum(tokens.counts), end_id)
            blocks, block_starts = pack(ids, percentile)
            list_cols = [
                to_list_array(arr, [len(arr)])
                for arr in (chunk["doc_id"], tokens.counts + 1, block_starts)
            ]
            yield to_record_batch(
                [[shard], [offset], [len(ids)], *list_cols, [blocks]], schema
            )
            offset += len(ids)

    texts = docs.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    ordered = texts.repartitionByRange("doc_id", xxhash64("text")).sortWithinPartitions(
        "doc_id", xxhash64("text")
    )
    ordered.mapInArrow(encode_partition, _SEGMENTS_SCHEMA).write.options(
        **_PARQUET_WRITE_OPTIONS
    ).format("parquet").save(f"{path}/segments")

    # One row per write task regardless of document count, so the unpartitioned window stays small.
    shards = (
        _read_segments(docs.sparkSession, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards.select("shard", start.alias("start"), "n_tokens").write.parquet(
        f"{path}/shards"
    )


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode a token file directory into one row per document.

    Returns `doc_id`, `start` (global offset in the stream), `n_tokens` (including the end id),
    `ids_crc32` (checksum of the ids as little-endian 32-bit integers) and, if `with_ids` is true, `ids`.
    """
    ddl = "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids_crc32 bigint"
    if with_ids:
        ddl += ", ids array<int>"
    schema = arrow_schema(ddl)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_struct_array():
                block_starts, lengths = (
                    segment[name].values.to_numpy()
                    for name in ("block_starts", "lengths")
                )
                ids = unpack(
                    segment["blocks"].as_buffer(),
                    block_starts,
                    0,
                    segment["n_tokens"].as_py(),
                )
                documents = Ragged(ids, lengths)
                columns = [
                    segment["doc_ids"].values,
                    pa.repeat(segment["shard"], len(lengths)),
                    documents.starts + segment["offset"].as_py(),
                    lengths,
                    [zlib.crc32(document) for document in documents.rows()],
                ]
                yield to_record_batch(
                    [*columns, documents.to_arrow()] if with_ids else columns, schema
                )

    shards = (
        spark.read.schema(_SHARDS_SCHEMA)
        .parquet(f"{path}/shards")
        .select("shard", "start")
    )
    documents = join_on_keys(
        _read_segments(spark, path).mapInArrow(decode_partition, ddl), shards, ["shard"]
    )
    return documents.selectExpr("doc_id", "start + offset AS start", *schema.names[3:])


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{path}/segments")
