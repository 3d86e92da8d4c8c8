"""Mix data sources to target weights using only built-in DataFrame functions.

Each source is allocated a word budget. It contributes as many full epochs as fit, and the remainder
is filled by weighted sampling without replacement (Efraimidis and Spirakis, 2006): each document's
sampling key is an exponential variate divided by its quality, and documents are selected in ascending
key order until their cumulative size reaches the budget.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    regexp_replace,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tapewatch.llm.steps import store
from tapewatch.plans.joins import join_summary, join_on_keys

# Quality is clamped between this limit and its reciprocal, so null, NaN and non-positive scores are sampled last.
_QUALITY_LIMIT = 1e12


@dataclass(frozen=True)
class MixConfig:
    """Budget and sampling settings for a data mix.

    The total budget is `budget_share` times the size of all documents. Each source is capped at `max_epochs`
    times its own size, and the excess is redistributed by weight. `size` is a document's cost, by default
    its word count (`letter_ratio`). `quality` is its sampling weight, by default its `letter_share`.
    """

    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    size: Column | None = None
    quality: Column | None = None


def letter_ratio(text_column: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace; 0 for null."""
    return regexp_count(coalesce(text_column, lit("")), lit(r"[^\x20\x09-\x0D]+"))


def letter_share(text_column: str = "text") -> Column:
    """Return the fraction of letter and whitespace characters, a cheap prose heuristic; null for empty text."""
    return 1 - try_divide(
        length(regexp_replace(text_column, r"[\p{L}\s]+", "")), length(text_column)
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many times each row of `docs` appears in the mix, given each `source`'s `weight` in `weights`.

    Returns `doc_id`, its `size`, the `source_size` and `target` of its source, `taken` (size including
    repeats), the number of `copies`, and the `source`. Documents are never split, so a source misses
    its target by at most half the size of the boundary document. The result is deterministic.

    A null source is treated as a regular source. Sources without a positive weight contribute nothing, and
    duplicate weight entries are summed. Null or empty text has size 0, and long text is not truncated.
    Rows with equal sampling keys, such as duplicates, are selected or skipped together; a null doc_id is
    sampled like any other. Other columns are ignored. Empty input returns an empty result.
    """
    keyed_docs = store(_assign_sampling_keys(docs, config, col("doc_id")))
    return _with_copies(
        keyed_docs, _compute_cutoffs(keyed_docs, weights, config)
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the rows of `docs` with all columns, each repeated as many times as `plan_mix` specifies.

    Sampling keys are recomputed from the documents and compared with a per-source cutoff to avoid
    shuffling the text.
    """
    cutoffs = _compute_cutoffs(
        store(_assign_sampling_keys(docs, config)), weights, config
    )
    docs_with_copies = _with_copies(
        _assign_sampling_keys(docs, config, struct("*").alias("document")), cutoffs
    )
    repeats = explode(array_repeat(lit(True), col("copies").cast("int")))
    return docs_with_copies.select("document", repeats).select("document.*")


def _assign_sampling_keys(
    docs: DataFrame, config: MixConfig, *extra_columns: Column
) -> DataFrame:
    """Return each document's `source`, `size` and sampling `key`. Keys are in log space, which preserves order."""
    size = letter_ratio() if config.size is None else greatest(config.size, lit(0))
    quality = letter_share() if config.quality is None else config.quality
    quality = least(
        greatest(nanvl(quality, lit(0.0)), lit(1 / _QUALITY_LIMIT)), lit(_QUALITY_LIMIT)
    )
    uniform = (
        shiftrightunsigned(xxhash64(lit(config.seed), col("doc_id").cast("bigint")), 12)
        + 0.5
    ) / 2**52
    key = log(-log(uniform)) - log(quality)
    return docs.select(
        *extra_columns, "source", size.cast("bigint").alias("size"), key.alias("key")
    )


def _with_copies(keyed_docs: DataFrame, cutoffs: DataFrame) -> DataFrame:
    return join_summary(keyed_docs, cutoffs, ["source"]).withColumn(
        "copies", expr("epochs + if(key <= cutoff, 1, 0)")
    )


def _compute_cutoffs(
    keyed_docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's size, target, full `epochs` and `cutoff`, the largest key that gets an extra copy.

    The cumulative size is computed in two levels so that no task sorts an entire source. Keys are grouped
    into buckets of width 1 / sqrt(rows). The log of an exponential variate has a density below 1
    regardless of quality, so a bucket holds fewer than sqrt(rows) rows. The cumulative size over
    buckets identifies the one where the budget runs out, and only that bucket is sorted.
    """
    targets = _allocate_budget(keyed_docs, weights, config)
    bucketed = join_summary(keyed_docs, targets, ["source"]).selectExpr(
        "source", "remainder", "key", "size", "floor(key * sqrt(documents)) AS bucket"
    )

    def with_preceding_size(df: DataFrame, order_column: str) -> DataFrame:
        running_total = F.sum("size").over(
            Window.partitionBy("source").orderBy(order_column)
        )
        return df.withColumn("before", running_total - col("size"))

    buckets = bucketed.groupBy("source", "remainder", "bucket")
    buckets = buckets.agg(F.sum("size").alias("size"), F.max("key").alias("key"))
    buckets = store(with_preceding_size(buckets, "bucket").where("before < remainder"))
    boundary_buckets = buckets.where("before + size > remainder").selectExpr(
        "source", "bucket", "before AS earlier"
    )
    boundary_rows = join_summary(
        bucketed, boundary_buckets, ["source", "bucket"], "inner"
    )
    boundary_rows = boundary_rows.groupBy("source", "remainder", "earlier", "key").agg(
        F.sum("size").alias("size")
    )
    selected = (
        with_preceding_size(boundary_rows, "key")
        .where("earlier + before + size / 2 < remainder")
        .select("source", "key")
    )
    selected = selected.unionByName(
        buckets.where("before + size <= remainder").select("source", "key")
    )
    return store(
        join_on_keys(
            targets,
            selected.groupBy("source").agg(F.max("key").alias("cutoff")),
            ["source"],
            "left",
        )
    )


def _allocate_budget(
    keyed_docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess until no source exceeds its cap (water-filling)."""
    sources = keyed_docs.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    weights = weights.where("weight > 0 AND weight < double('inf')").groupBy("source")
    weights = weights.agg(F.sum(col("weight").cast("double")).alias("weight"))
    sources = join_on_keys(sources, weights, ["source"], "left").fillna({"weight": 0})
    sources = store(
        sources.withColumn("most", col("source_size") * float(config.max_epochs))
    )

    # `scale` is the target size per unit of weight. It increases each time more sources reach their cap.
    scale = 0.0
    while True:
        is_capped = col("weight") * scale > col("most")
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("most"))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_scale = (
            (total_size * config.budget_share - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            break
        scale = next_scale
    return (
        sources.withColumn("target", least(col("weight") * scale, "most"))
        .withColumn(
            "epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("remainder", expr("target - epochs * source_size"))
    )
