"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Prefix filtering relies on two similar sets sharing one of their first few shingles (their *prefixes*)
under any global ordering. Candidates must pass this filter under several orderings (Rong et al., 2013),
which unrelated documents almost never do, before their full sets are compared. When thousands of
near-duplicates are mutual candidates, `tapewatch.llm.cliques` verifies them in bulk.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, xxhash64

from tapewatch.llm.cliques import find_jaccard_cliques
from tapewatch.llm.linking import (
    FindCliques,
    Linked,
    as_ratio,
    compare_in_blocks,
    find_components_in_blocks,
    merge_overlapping_blocks,
    overlaps,
    filter_by_jaccard,
    filter_shared_keys,
    with_clusters,
)
from tapewatch.llm.ragged import Ragged, to_list_array, concat_ranges
from tapewatch.llm.shingles import Words
from tapewatch.llm.steps import (
    join_by_id,
    map_texts,
    deduplicate_by_id,
    store,
    exclude_doc_ids,
)
from tapewatch.plans.joins import join_summary
from tapewatch.sources.scratch import release

# Maximum number of frequent shingles to track, in a lookup table of `_FREQUENCY_BUCKETS` bytes.
MAX_FREQUENT_SHINGLES = 2**18
_FREQUENCY_BUCKETS = 2**22


def jaccard_join(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, orders: int = 3
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Returns each document's `doc_id`, `n_shingles`, `n_links` to other documents, and `component_id`
    (the minimum doc_id in its connected component). The threshold is inclusive.

    Text is split on ASCII whitespace, with A-Z lowercased, and is never truncated. Text with fewer than
    `shingle_words` words forms a single shingle; null or blank text has no shingles and is never linked.
    Shingles are compared by length and a 58-bit hash. Rows with a null doc_id are dropped, the rest are
    deduplicated by doc_id, and columns other than doc_id and text are ignored. Empty input returns an
    empty result. The number of `orders` affects performance only, never the result.
    """
    candidates = _find_candidates(
        deduplicate_by_id(docs), shingle_words, as_ratio(threshold), orders
    )
    link_counts = compare_in_blocks(
        candidates.members, candidates.linked, candidates.find_cliques
    )
    release(candidates.members)
    return with_clusters(candidates.sizes, "doc_id", candidates.classes, link_counts)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, orders: int = 3
) -> DataFrame:
    """Keep the document with the minimum doc_id in each `jaccard_join` component, preserving all columns.

    Link counts are not needed here, so near-duplicates already known to be connected are not compared.
    """
    docs = deduplicate_by_id(docs)
    candidates = _find_candidates(docs, shingle_words, as_ratio(threshold), orders)
    components = find_components_in_blocks(candidates.members, candidates.linked)
    release(candidates.members)
    duplicates = candidates.classes.join(components, "node", "left").where(
        "copies > 1 OR component <> node"
    )
    canonical_ids = store(
        duplicates.selectExpr("digest", "coalesce(component, node) AS keeper")
    )
    return exclude_doc_ids(
        docs,
        join_summary(candidates.sizes, canonical_ids, ["digest"], "inner").where(
            "doc_id <> keeper"
        ),
    )


@dataclass(frozen=True)
class _Candidates:
    """Shingle set `sizes` and digests, equivalence `classes` of identical sets, and block `members` to verify."""

    sizes: DataFrame
    classes: DataFrame
    members: DataFrame
    linked: Linked
    find_cliques: FindCliques


@dataclass(frozen=True)
class _PrefixFilters:
    """Prefix filters for several global shingle orderings.

    Every ordering puts frequent shingles last so that boilerplate does not generate candidates. The rest
    are hashed into one bucket per ordering, and each ordering starts with the longest in its own bucket.
    """

    shingle_words: int
    threshold: Fraction
    orders: int
    frequency_classes: np.ndarray

    def sets(self, texts: pa.Array) -> Ragged:
        return _shingle_sets(texts, self.shingle_words)

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return each set's minimum overlap with any match, which is also the minimum size of a match."""
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def extension(self, sizes: np.ndarray) -> np.ndarray:
        """Return the extension length, about half a prefix. Each extra shingle adds one to the required overlap."""
        min_overlap = self.least_overlap(sizes)
        return np.minimum((sizes - min_overlap) // 2, np.maximum(min_overlap - 1, 0))

    def prefixes(
        self, sets: Ragged, order: int, longer_by: np.ndarray | int = 0
    ) -> Ragged:
        buckets = ((sets.values % self.orders).astype(np.int64) + order) % self.orders
        freq_classes = self.frequency_classes[sets.values & (_FREQUENCY_BUCKETS - 1)]
        sort_idx = np.argsort(
            (sets.owners * 64 + freq_classes) * self.orders + buckets, kind="stable"
        )
        lengths = np.minimum(
            sets.counts - self.least_overlap(sets.counts) + 1 + longer_by, sets.counts
        )
        return Ragged(
            sets.values[sort_idx[concat_ranges(sets.starts, lengths)]].view(np.int64),
            lengths,
        )

    def linked(self, texts: pa.Array, candidates: np.ndarray) -> np.ndarray:
        """Apply the size filter and each ordering's prefix filter, then verify the remaining pairs."""
        sets = self.sets(texts)
        meets_min_size = sets.counts[:, None] >= self.least_overlap(sets.counts)
        candidates = candidates & meets_min_size & meets_min_size.T
        for order in range(self.orders):
            candidates &= overlaps(self.prefixes(sets, order)) > 0
        return filter_by_jaccard(sets, candidates, self.threshold)

    def find_cliques(self, skewed_rows: DataFrame) -> DataFrame:
        return find_jaccard_cliques(skewed_rows, self.sets, self.threshold)


def _find_candidates(
    docs: DataFrame, shingle_words: int, threshold: Fraction, orders: int
) -> _Candidates:
    if not 2 <= orders < 64:
        raise ValueError(
            f"the number of orders must lie between 2 and 63, unlike {orders}"
        )
    texts = docs.select("doc_id", "text")
    filters = _PrefixFilters(
        shingle_words, threshold, orders, _frequency_classes(texts, shingle_words)
    )
    profiles = store(_build_prefix_profiles(texts, filters))
    sizes = store(profiles.select("doc_id", "n_shingles", "digest"))
    digest_groups = sizes.where("n_shingles > 0").groupBy("digest")
    digest_groups = store(
        digest_groups.agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
    )

    labelled = digest_groups.selectExpr(
        "node AS doc_id", "copies", "xxhash64(digest) AS label"
    )
    candidates = store(
        labelled.join(_filter_by_prefix_overlap(profiles), "label"),
        superseding=profiles,
    )
    candidates = store(
        join_by_id(texts, candidates).withColumnRenamed("doc_id", "node")
    )
    members = store(
        candidates.join(_assign_blocks(candidates, filters), "label"),
        superseding=candidates,
    )
    return _Candidates(
        sizes, digest_groups, members, filters.linked, filters.find_cliques
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    return Words.exact(texts).sized_shingles(shingle_words).as_sets()


def _frequency_classes(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """Return the approximate log2 document frequency of frequent shingles by hash bucket; 0 for the rest.

    All documents are scanned, but each batch emits only shingles repeated within it, which skips the many
    rare ones. Estimation errors affect performance only, since every ordering produces the same links.
    """

    def count_repeated_shingles(batch: pa.RecordBatch) -> list:
        shingles, doc_counts = np.unique(
            _shingle_sets(batch["text"].unique(), shingle_words).values,
            return_counts=True,
        )
        return [shingles[doc_counts > 1].view(np.int64), doc_counts[doc_counts > 1]]

    partial_counts = map_texts(
        texts.select("text"), count_repeated_shingles, "shingle bigint, holders bigint"
    )
    counts = store(
        partial_counts.groupBy("shingle").agg(F.sum("holders").alias("holders"))
    )
    total = counts.agg(F.sum("holders")).first()[0] or 0
    # At most `MAX_FREQUENT_SHINGLES` counts can exceed this fraction of the total, which bounds the collect.
    frequent = counts.where(col("holders") > total / MAX_FREQUENT_SHINGLES).toArrow()
    release(counts)
    freq_classes = np.zeros(_FREQUENCY_BUCKETS, np.uint8)
    log_counts = np.log2(frequent["holders"].to_numpy()).astype(np.uint8)
    np.maximum.at(
        freq_classes,
        frequent["shingle"].to_numpy() & (_FREQUENCY_BUCKETS - 1),
        log_counts,
    )
    return freq_classes


def _build_prefix_profiles(texts: DataFrame, filters: _PrefixFilters) -> DataFrame:
    """Compute each document's set size, digest, extended prefix, and the prefix overlap required for a match."""

    def profile_batch(batch: pa.RecordBatch) -> list:
        sets = filters.sets(batch["text"])
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets.rows()]
        prefixes = filters.prefixes(sets, 0, longer_by=filters.extension(sets.counts))
        required_overlap = 1 + filters.extension(filters.least_overlap(sets.counts))
        return [
            batch["doc_id"],
            sets.counts,
            digests,
            prefixes.to_arrow(),
            required_overlap,
        ]

    return map_texts(
        texts,
        profile_batch,
        "doc_id bigint, n_shingles bigint, digest binary, prefix array<bigint>, needed bigint",
    )


def _filter_by_prefix_overlap(profiles: DataFrame) -> DataFrame:
    """Return the `label` of each set whose extended prefix overlaps enough with others. Most sets are pruned."""
    labelled = profiles.withColumn("label", xxhash64("digest"))
    overlap_counts = (
        filter_shared_keys(
            labelled.select("label", explode("prefix").alias("key")), "label"
        )
        .groupBy("label")
        .count()
    )
    # Each duplicate of a set contributes the same overlap count, so sum the requirement over duplicates too.
    required_overlap = labelled.groupBy("label").agg(F.sum("needed").alias("needed"))
    return (
        overlap_counts.join(required_overlap, "label")
        .where("count >= needed")
        .select("label")
    )


def _assign_blocks(candidates: DataFrame, filters: _PrefixFilters) -> DataFrame:
    """Assign each `label` the first ordering's `blocks` where it also collides with a member under all others."""

    def compute_prefixes(batch: pa.RecordBatch) -> list:
        sets = filters.sets(batch["text"])
        prefixes = [filters.prefixes(sets, order) for order in range(filters.orders)]
        keys = np.concatenate(
            [prefix.values + order for order, prefix in enumerate(prefixes)]
        )
        labels, lengths = (
            np.tile(arr, filters.orders)
            for arr in (batch["label"].to_numpy(), prefixes[0].counts)
        )
        return [
            labels,
            np.arange(filters.orders).repeat(len(batch)),
            to_list_array(keys, lengths),
        ]

    texts = candidates.select("label", "text")
    prefixes = store(
        map_texts(
            texts,
            compute_prefixes,
            "label bigint, ordering bigint, prefix array<bigint>",
        )
    )
    entries = prefixes.select("label", "ordering", explode("prefix").alias("key"))
    leaders = store(
        filter_shared_keys(entries, "label").drop("key").distinct(),
        superseding=prefixes,
    )

    # Sets that share a prefix shingle share its `leader` (minimum label), so it can serve as the blocking key.
    blocks = leaders.where("ordering = 0").selectExpr("label", "leader AS block")
    block_keys = blocks.join(leaders.where("ordering > 0"), "label")
    block_keys = store(
        block_keys.selectExpr(
            "label", "block", "ordering", "xxhash64(block, ordering, leader) AS key"
        )
    )
    return merge_overlapping_blocks(
        filter_shared_keys(block_keys, "label")
        .groupBy("label", "block")
        .agg(expr("bit_count(bit_or(shiftleft(1L, int(ordering)))) AS orders_met"))
        .where(col("orders_met") == filters.orders - 1)
    )
