"""Passage-level deduplication: remove repeated passages and keep the rest of each document.

Near-duplicate paragraphs are found with MinHash LSH, verified by exact Jaccard similarity, and clustered.
Paragraph matching misses passages that are embedded in a longer paragraph or span several short ones.
These are detected by fingerprinting content-defined word windows (winnowing: Schleimer, Wilkerson
and Aiken, 2003). Exhaustive n-gram comparison runs only near the boundaries of a duplicate span,
to locate its exact first and last word.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    isnull,
    lead,
    lit,
    split,
)

from tapewatch.functions.evaluation import evaluate_once
from tapewatch.llm.linking import (
    as_ratio,
    find_components_in_blocks,
    merge_overlapping_blocks,
    filter_by_jaccard,
    filter_shared_keys,
)
from tapewatch.llm.ragged import (
    Ragged,
    to_list_array,
    list_lengths,
    concat_ranges,
    start_offsets,
)
from tapewatch.llm.shingles import HASH_MULTIPLIER, Words
from tapewatch.llm.steps import join_by_id, map_texts, deduplicate_by_id, store
from tapewatch.plans.joins import join_summary
from tapewatch.sources.scratch import release

_SIGNATURES_SCHEMA = """doc_id bigint,
    paragraphs array<struct<label: bigint, line: int, start: int, end: int>>,
    bands array<struct<label: bigint, keys: array<bigint>>>,
    windows array<struct<key: bigint, start: int>>"""

_RESULT_SCHEMA = """doc_id bigint, text string, n_words bigint, repeated_words bigint, removed_words bigint,
    removed array<struct<start: int, end: int>>"""


@dataclass(frozen=True)
class Banding:
    """MinHash LSH parameters: `bands` bands of `rows` hashes each. Two sets collide if any band matches in full."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int = 80) -> "Banding":
        """Return the most selective banding that achieves `recall` for pairs with similarity exactly `threshold`."""
        for rows in range(max_hashes, 0, -1):
            bands = (
                1
                if threshold == 1
                else math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
            )
            if bands * rows <= max_hashes:
                return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def keys(self, shingles: Ragged) -> np.ndarray:
        """Compute one LSH bucket key per band for each row of `shingles`. Rows must be non-empty."""
        keys = np.tile(
            np.arange(self.bands, dtype=np.uint64)[:, None], len(shingles.counts)
        )
        starts = shingles.starts
        for band in range(self.bands):
            for row in range(self.rows):
                permutation = np.uint64(
                    xxhash.xxh3_64_intdigest(bytes([band, row])) | 1
                )
                keys[band] = keys[band] * HASH_MULTIPLIER + np.minimum.reduceat(
                    shingles.values * permutation, starts
                )
        return keys.T.ravel().view(np.int64)


@dataclass(frozen=True)
class PassageRules:
    """Settings for duplicate passage detection.

    A paragraph is a line of at least `min_paragraph_words` words. Two paragraphs are near-duplicates if
    the Jaccard similarity of their shingles is at least `threshold`. Pairs at the threshold are detected
    with probability `recall`, and more similar pairs almost always. Any `passage_words` consecutive words
    shared by two documents are guaranteed to contain a fingerprinted window of `window_words` words.
    Shorter matches, down to the window size, may also be detected.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.995
    min_paragraph_words: int = 20
    passage_words: int = 50
    window_words: int = 32

    def __post_init__(self) -> None:
        if not 0 < self.window_words <= self.passage_words:
            raise ValueError(
                f"a window of {self.window_words} words does not fit a passage of {self.passage_words}"
            )

    @property
    def margin(self) -> int:
        """Maximum number of words a passage can extend beyond its fingerprinted window."""
        return self.passage_words - self.window_words


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove passages that already appear in an earlier document or an earlier paragraph of the same document.

    Each cluster of similar paragraphs keeps its first member, ordered by doc_id and position. A shared
    window is kept in the document with the lowest doc_id. Any sequence of at least `passage_words` words
    that appears in an earlier document is removed in full.

    Returns one row per document with `doc_id`, the remaining `text`, the original word count `n_words`,
    `repeated_words` (including retained first occurrences), `removed_words`, and the `removed` spans
    as character offsets into the original text. Removed spans include their trailing whitespace.

    Words are split on ASCII whitespace, with A-Z lowercased. Identical paragraphs and windows are
    matched by 64-bit hash. Texts are never truncated, and null or empty texts are returned unchanged.
    Rows with a null doc_id are dropped, the rest are deduplicated by doc_id, and columns other than
    doc_id and text are ignored. Empty input produces empty output.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    threshold = as_ratio(rules.threshold)
    banding = Banding.tuned(rules.threshold, rules.recall)
    signatures = store(
        map_texts(
            texts,
            lambda chunk: _compute_signatures(chunk, rules, banding),
            _SIGNATURES_SCHEMA,
        )
    )

    paragraphs = signatures.select("doc_id", inline("paragraphs"))
    clusters = _cluster_paragraphs(
        texts, paragraphs, signatures.select(inline("bands")), rules, threshold
    )
    duplicate_paragraphs = _find_duplicate_paragraphs(paragraphs, clusters)
    windows = store(
        filter_shared_keys(signatures.select("doc_id", inline("windows")), "doc_id"),
        superseding=signatures,
    )
    ngrams = store(_find_boundary_ngrams(texts, windows, rules))
    duplicate_spans = _find_duplicate_spans(windows, rules.window_words).unionByName(
        _find_duplicate_spans(filter_shared_keys(ngrams, "doc_id"), rules.passage_words)
    )
    spans_by_doc = duplicate_paragraphs.unionByName(duplicate_spans).groupBy("doc_id")
    spans_by_doc = store(
        spans_by_doc.agg(expr("collect_list(struct(start, end, goes)) AS repeats"))
    )
    release(windows, ngrams)
    texts_with_spans = texts.withColumn("is_null", isnull("text")).join(
        spans_by_doc, "doc_id", "left"
    )
    return map_texts(texts_with_spans, _remove_duplicate_spans, _RESULT_SCHEMA)


def _compute_signatures(
    chunk: pa.RecordBatch, rules: PassageRules, banding: Banding
) -> list:
    """Compute the `_SIGNATURES_SCHEMA` columns. `label` hashes a paragraph's words; positions are word offsets."""
    lines = pc.split_pattern(chunk["text"], "\n")
    words = Words.exact(lines.flatten())
    line_word_counts = Ragged(words.counts, list_lengths(lines))
    doc_word_counts = line_word_counts.sums()

    is_paragraph = words.counts >= max(rules.min_paragraph_words, 1)
    in_paragraph = np.repeat(is_paragraph, words.counts)
    paragraphs = Words(
        words.hashes[in_paragraph],
        words.lengths[in_paragraph],
        words.counts[is_paragraph],
    )
    labels = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest,
            Ragged(paragraphs.hashes, paragraphs.counts).rows(),
        ),
        np.uint64,
    )
    labels = labels.view(np.int64)
    doc_indices = line_word_counts.owners[is_paragraph]
    line_numbers = np.flatnonzero(is_paragraph) - line_word_counts.starts[doc_indices]
    starts = (
        start_offsets(words.counts)[is_paragraph]
        - start_offsets(doc_word_counts)[doc_indices]
    )
    keys = to_list_array(
        banding.keys(paragraphs.shingles(rules.shingle_words)),
        np.full(len(labels), banding.bands),
    )
    paragraphs_per_doc = line_word_counts.where(is_paragraph).counts
    return [
        chunk["doc_id"],
        to_list_array(
            _to_struct_array(
                label=labels,
                line=line_numbers,
                start=starts,
                end=starts + paragraphs.counts,
            ),
            paragraphs_per_doc,
        ),
        to_list_array(_to_struct_array(label=labels, keys=keys), paragraphs_per_doc),
        _winnow(Words(words.hashes, words.lengths, doc_word_counts), rules),
    ]


def _winnow(words: Words, rules: PassageRules) -> pa.Array:
    """Fingerprint each document by selecting the minimum-hash window in every span of `passage_words` words."""
    windows = words.shingles(rules.window_words)
    windows_per_span = rules.margin + 1
    span_starts = concat_ranges(
        windows.starts, np.maximum(words.counts - rules.passage_words + 1, 0)
    )
    selected = (
        span_starts
        + sliding_window_view(windows.values, windows_per_span).argmin(axis=1)[
            span_starts
        ]
        if len(span_starts)
        else span_starts
    )
    selected = selected[np.diff(selected, prepend=-1) > 0]
    counts = windows.count_per_row(selected)
    starts = selected - np.repeat(windows.starts, counts)
    return to_list_array(
        _to_struct_array(key=windows.values[selected].view(np.int64), start=starts),
        counts,
    )


def _find_boundary_ngrams(
    texts: DataFrame, windows: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return the `key` and `start` of each `passage_words`-gram around shared `windows` near a span boundary.

    A duplicated word not covered by any window is within `margin` of a window that the earlier document
    also selected. Every document containing such a window therefore emits the n-grams around it, and
    the interior of a duplicate span needs no extra work.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("start")

    def is_span_boundary(direction: int) -> Column:
        distance = F.abs(lead("start", direction).over(doc_window) - col("start"))
        return coalesce(distance > rules.window_words, lit(True))

    duplicates = windows.where("doc_id <> leader").withColumns(
        {"opens": is_span_boundary(-1), "closes": is_span_boundary(1)}
    )
    near_start = bool_or("opens").over(doc_window.rangeBetween(-rules.margin, 0))
    near_end = bool_or("closes").over(doc_window.rangeBetween(0, rules.margin))
    boundary_keys = store(
        duplicates.withColumn("is_outer", near_start | near_end)
        .where("is_outer")
        .select("key")
        .distinct()
    )
    starts_by_doc = join_summary(windows, boundary_keys, ["key"], "left_semi").groupBy(
        "doc_id"
    )
    starts_by_doc = store(
        starts_by_doc.agg(collect_list("start").alias("window_starts")),
        superseding=boundary_keys,
    )

    def extract_ngrams(chunk: pa.RecordBatch) -> list:
        ngrams = Words.exact(chunk["text"]).shingles(rules.passage_words)
        window_starts = Ragged.of_lists(chunk["window_starts"])
        first = np.maximum(window_starts.values - rules.margin, 0)
        last = np.minimum(window_starts.values, ngrams.counts[window_starts.owners] - 1)
        ngram_indices = np.unique(
            concat_ranges(ngrams.starts[window_starts.owners] + first, last - first + 1)
        )
        doc_indices = ngrams.owners[ngram_indices]
        return [
            chunk["doc_id"].take(doc_indices),
            ngrams.values[ngram_indices].view(np.int64),
            ngram_indices - ngrams.starts[doc_indices],
        ]

    return map_texts(
        join_by_id(texts, starts_by_doc),
        extract_ngrams,
        "doc_id bigint, key bigint, start int",
    )


def _find_duplicate_spans(shared_ngrams: DataFrame, ngram_size: int) -> DataFrame:
    """Convert shared n-grams to word spans. `goes` flags a span for removal if an earlier document contains it."""
    return shared_ngrams.selectExpr(
        "doc_id", "start", f"start + {ngram_size} AS end", "doc_id <> leader AS goes"
    )


def _cluster_paragraphs(
    texts: DataFrame,
    paragraphs: DataFrame,
    bands: DataFrame,
    rules: PassageRules,
    threshold: Fraction,
) -> DataFrame:
    """Return the connected `component` of each paragraph `label` that has a near-duplicate."""
    collisions = filter_shared_keys(
        bands.select("label", explode("keys").alias("key")), "label"
    )
    blocks = merge_overlapping_blocks(collisions.withColumnRenamed("leader", "block"))
    first_occurrences = paragraphs.groupBy("label").agg(
        expr("min(struct(doc_id, line)) AS place")
    )
    candidates_by_doc = first_occurrences.join(blocks, "label").groupBy("place.doc_id")
    candidates_by_doc = store(
        candidates_by_doc.agg(
            expr("collect_list(struct(place.line, label, blocks)) AS wanted")
        )
    )
    member_expr = "each -> struct(each.label AS node, 1L AS copies, lines[each.line] AS text, each.blocks AS blocks)"
    doc_lines = join_by_id(texts, candidates_by_doc).select(
        "wanted", evaluate_once(split("text", "\n")).alias("lines")
    )
    members = store(
        doc_lines.selectExpr(f"inline(transform(wanted, {member_expr}))"),
        superseding=candidates_by_doc,
    )

    def verify_candidates(lines: pa.Array, candidates: np.ndarray) -> np.ndarray:
        return filter_by_jaccard(
            Words.exact(lines).shingles(rules.shingle_words).as_sets(),
            candidates,
            threshold,
        )

    components = find_components_in_blocks(members, verify_candidates)
    release(members)
    return components.withColumnRenamed("node", "label")


def _find_duplicate_paragraphs(paragraphs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return paragraphs in clusters with multiple members. `goes` flags all but the first of each for removal."""
    clustered = join_summary(paragraphs, store(clusters), ["label"])
    clustered = store(
        clustered.selectExpr(
            "doc_id", "start", "end", "coalesce(component, label) AS cluster"
        )
    )
    cluster_stats = clustered.groupBy("cluster").agg(
        expr("min(struct(doc_id, start)) AS first"), count("*").alias("size")
    )
    return join_summary(
        clustered, store(cluster_stats.where("size > 1")), ["cluster"], "inner"
    ).selectExpr("doc_id", "start", "end", "struct(doc_id, start) <> first AS goes")


def _remove_duplicate_spans(chunk: pa.RecordBatch) -> list:
    """Remove the spans flagged in `repeats` from each text and return the `_RESULT_SCHEMA` columns."""
    data = Ragged.of_bytes(chunk["text"])
    is_whitespace = (data.values == 0x20) | (data.values >= 0x09) & (
        data.values <= 0x0D
    )
    follows_whitespace = np.roll(is_whitespace, 1)
    follows_whitespace[data.starts[data.counts > 0]] = True
    word_starts = np.flatnonzero(follows_whitespace & ~is_whitespace)
    words = Ragged(word_starts, data.count_per_row(word_starts))

    span_starts, span_ends, should_remove = (
        field.to_numpy(zero_copy_only=False)
        for field in chunk["repeats"].flatten().flatten()
    )
    lengths = span_ends - span_starts
    span_starts = span_starts + np.repeat(words.starts, list_lengths(chunk["repeats"]))
    is_repeated, is_removed = np.zeros((2, len(word_starts)), bool)
    is_repeated[concat_ranges(span_starts, lengths)] = True
    is_removed[concat_ranges(span_starts[should_remove], lengths[should_remove])] = True

    # Extend each removed word's byte range to the next word or the end of its text, then merge adjacent ranges.
    doc_indices = words.owners[is_removed]
    starts = word_starts[is_removed]
    ends = np.minimum(
        np.append(word_starts, len(data.values))[1:][is_removed],
        np.cumsum(data.counts)[doc_indices],
    )
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = (starts[1:] != ends[:-1]) | (
        doc_indices[1:] != doc_indices[:-1]
    )
    byte_ranges = (
        np.column_stack([starts[is_range_start], ends[np.roll(is_range_start, -1)]])
        - data.starts[doc_indices[is_range_start], None]
    )
    ranges_per_text = Ragged(
        byte_ranges, np.bincount(doc_indices[is_range_start], minlength=len(chunk))
    ).rows()

    cleaned_texts, removed_spans = zip(
        *map(_remove_byte_ranges, data.rows(), ranges_per_text)
    )
    cleaned_texts = pa.array(
        cleaned_texts, pa.string(), mask=chunk["is_null"].to_numpy(zero_copy_only=False)
    )
    counts = [Ragged(flags, words.counts).sums() for flags in (is_repeated, is_removed)]
    return [chunk["doc_id"], cleaned_texts, words.counts, *counts, removed_spans]


def _remove_byte_ranges(
    text: np.ndarray, cuts: np.ndarray
) -> tuple[str, list[tuple[int, int]]]:
    """Remove the byte ranges in `cuts`. Return the decoded text and the removed ranges as character offsets."""
    segments = [segment.tobytes().decode() for segment in np.split(text, cuts.ravel())]
    bounds = np.cumsum([len(segment) for segment in segments]).tolist()
    return "".join(segments[::2]), list(zip(bounds[::2], bounds[1::2]))


def _to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
