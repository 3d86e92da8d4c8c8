"""Pipeline that turns raw documents into token files for model training.

    spark-submit corpus_pipeline.py DATA_DIR TOKEN_DIR

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve the input schema, including extra columns, and empty input yields empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tapewatch.llm.decontamination import drop_contaminated
from tapewatch.llm.jaccard_join import drop_near_duplicates
from tapewatch.llm.mixing import mix_documents
from tapewatch.llm.quality import drop_low_quality
from tapewatch.llm.queries import (
    read_corpus_table,
    rotating_weights,
    train_on_labels,
    write_and_verify_tokens,
)
from tapewatch.llm.steps import store
from tapewatch.session import get_or_create_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the compression classifier rejects. Null and empty texts are kept if most labels are good."""
    return drop_low_quality(docs, train_on_labels(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest doc_id in each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles).

    Texts with no words are all kept. Rows are also deduplicated by doc_id, and null doc_ids are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target weight. Upsampling produces duplicate rows."""
    return mix_documents(docs, rotating_weights(docs))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files and read back each row's position and checksum."""
    return write_and_verify_tokens(docs, token_dir)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in the data directory `sf_dir` and return the last stage's output.

    Each stage's output is materialized as Parquet in the shared directory, so losing an executor recomputes
    at most part of one stage. Token files persist after the application exits only if `token_dir` is set.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_fn = (
            partial(stage, token_dir=token_dir) if stage is write_tokens else stage
        )
        docs = store(stage_fn(spark, docs, sf_dir), superseding=docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder of documents into token files."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("token_dir", help="new folder for the token files")
    args = parser.parse_args()
    written_df = run(
        get_or_create_session("corpus-pipeline"), args.data_dir, args.token_dir
    )
    written_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
