"""Predefined corpus queries. Each runs one operator on a data directory with its production settings.

The directory contains the Parquet tables `documents` (doc_id, text, source), `labels` (doc_id, quality),
`benchmark` (item_id, text), `embeddings` (vec_id, embedding, label), `pages` (page_id, url, html)
and `conversations` (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, expr, row_number

from tapewatch.llm.chat import audit_chats, format_chats, text_parts
from tapewatch.llm.decontamination import contamination_report
from tapewatch.llm.encoding import Encoder
from tapewatch.llm.grid_join import embedding_near_duplicates
from tapewatch.llm.jaccard_join import jaccard_join
from tapewatch.llm.mixing import plan_mix
from tapewatch.llm.passages import remove_repeated_passages
from tapewatch.llm.quality import QualityModel, score_quality, train_quality_model
from tapewatch.llm.token_counts import attribute_tokens
from tapewatch.llm.token_files import read_token_files, write_token_files
from tapewatch.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from tapewatch.sources.scratch import create_scratch_folder

END_OF_DOCUMENT_ID = 2

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def paragraph_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per paragraph so that the counts sum to the document's token count."""
    return attribute_tokens(
        read_corpus_table(spark, data_dir, "documents"), Encoder.load(spark)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in earlier documents, returning the remaining text and the removed spans."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    joined = jaccard_join(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )
    return joined.select("doc_id", "n_shingles", "component_id", "n_links")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label and flag one per cluster to keep."""
    return embedding_near_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), within=["label"]
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the URL rules, falling back to host reputation."""
    return filter_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to take from each document, with source weights cycling through 1, 2 and 3."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(docs, rotating_weights(docs))


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and return each document's position, length and checksum."""
    return write_and_verify_tokens(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = score_quality(docs, train_on_labels(docs, data_dir))
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return contamination_report(docs, read_corpus_table(spark, data_dir, "benchmark"))


def format_and_audit(conversations: DataFrame) -> DataFrame:
    """Format plain-text turns and return per-conversation digests computed from the formatted output."""
    turns = conversations.select("conv_id", "turn", "role", text_parts().alias("parts"))
    return audit_chats(
        format_chats(
            turns, Encoder.load(turns.sparkSession, special_strings_as_text=True)
        )
    )


def write_and_verify_tokens(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write token files and read them back. `path` defaults to a scratch directory scoped to the application."""
    spark = docs.sparkSession
    path = path or create_scratch_folder(spark, "tokens")
    write_token_files(docs, path, Encoder.load(spark), END_OF_DOCUMENT_ID)
    return read_token_files(spark, path, with_ids=False)


def train_on_labels(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train on two thirds of the labels in `data_dir`, holding out the rest for evaluation."""
    return train_quality_model(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").where(~_is_held_out()),
    )


def rotating_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to sorted sources, nulls last. The global window has only one row per source."""
    source_rank = row_number().over(Window.orderBy(asc_nulls_last("source")))
    return (
        docs.select("source").distinct().withColumn("weight", (source_rank - 1) % 3 + 1)
    )


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out() -> Column:
    return expr("crc32(binary(string(doc_id))) % 3 <=> 1")
