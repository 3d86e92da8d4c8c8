"""Detect benchmark items in documents, including reformatted or lightly edited copies.

For each distinct item length, a SimHash (Charikar, 2002) is computed over every sliding window of that
many words. Multi-index hashing (Norouzi, Punjani and Fleet, 2012) finds all items whose fingerprint is
within a Hamming radius, and each candidate is verified by the weighted Jaccard similarity of its shingles.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr

from tapewatch.llm.ragged import Ragged, concat_ranges, start_offsets
from tapewatch.llm.shingles import Words, shingle_lengths
from tapewatch.llm.steps import map_texts, sanitize_text, store, exclude_doc_ids

# The benchmark is sent to the executors in blocks of at most BLOCK_ITEMS items and BLOCK_CHARS
# characters (the last item may exceed the character limit). Each block requires one scan of the documents.
BLOCK_ITEMS = 10_000
BLOCK_CHARS = 2**22

_MATCHES_SCHEMA = "doc_id bigint, item_id bigint, similarity double, start_word bigint, end_word bigint"
_PRESENCE_FILTER_SIZE = 2**22
_WINDOW_BATCH_SIZE = 2**12
# Bit offsets at which a fingerprint is split into blocks for multi-index hashing.
_BIT_BLOCK_BOUNDARIES = (0, 13, 26, 39, 52, 64)


@dataclass(frozen=True)
class MatchRules:
    """Criteria for matching a document window to a benchmark item.

    The fingerprints must differ in at most `radius` of 64 bits, and the shingle sets must have a weighted
    Jaccard similarity of at least `threshold`. Shingles are weighted by length, so sequences of short,
    common words contribute little. Exact copies are always found. A match just above the threshold
    may fall outside the radius and be missed.
    """

    shingle_words: int = 3
    threshold: float = 0.6
    radius: int = 14


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row for each item of `benchmark` (item_id, text) found in each row of `docs`.

    Returns `doc_id`, `item_id`, and the `similarity`, `start_word` and `end_word` of the best window,
    taking the earliest on ties. Words are compared on letters and digits only, ignoring case and
    accents. A document shorter than an item is treated as one window, and long documents are searched
    in full. An item shorter than a shingle matches only a document consisting of exactly those words.

    Texts that are null or contain no words never match. Null and duplicate ids pass through unchanged,
    and other columns are ignored. The result is empty if either input is empty. Document text is never
    shuffled.
    """
    texts = docs.select("doc_id", "text")
    items = benchmark.select(
        col("item_id").cast("bigint"), sanitize_text("text").alias("text")
    ).distinct()
    matches = [
        store(map_texts(texts, _BenchmarkMatcher(block, rules).run, _MATCHES_SCHEMA))
        for block in _iter_benchmark_blocks(items)
    ]
    return (
        reduce(DataFrame.unionByName, matches)
        if matches
        else docs.sparkSession.createDataFrame([], _MATCHES_SCHEMA)
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return `contaminated`, `n_items`, `item_ids` and the maximum `similarity` (0 if unmatched) per doc_id.

    Rows with the same doc_id, including null, are aggregated together.
    """
    matches = find_benchmark_items(docs, benchmark, rules).select(
        "doc_id", "item_id", "similarity"
    )
    return (
        matches.unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            expr("count(similarity) > 0 AS contaminated"),
            expr("bigint(size(collect_set(item_id))) AS n_items"),
            expr("sort_array(collect_set(item_id)) AS item_ids"),
            expr("coalesce(max(similarity), 0) AS similarity"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns.

    Rows with the same doc_id, including null, are kept or dropped together.
    """
    return exclude_doc_ids(
        docs, find_benchmark_items(docs, benchmark, rules).select("doc_id").distinct()
    )


def simhashes(
    word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the 64-bit SimHash of each window of `word_hashes`. `starts` and `ends` must be non-decreasing.

    Overlapping windows share prefix sums of bit counts, so each word hash is unpacked only once.
    """
    disjoint_starts = np.maximum(starts, np.append(0, ends[:-1]))
    covered_hashes = word_hashes[concat_ranges(disjoint_starts, ends - disjoint_starts)]
    prefix_sums = np.zeros((len(covered_hashes) + 1, 64), np.int32)
    np.cumsum(
        np.unpackbits(covered_hashes.view(np.uint8)).reshape(-1, 64),
        axis=0,
        out=prefix_sums[1:],
    )
    end_offsets = np.cumsum(ends - disjoint_starts)
    lengths = ends - starts
    return np.packbits(
        prefix_sums[end_offsets] - prefix_sums[end_offsets - lengths]
        > (lengths // 2).astype(np.int32)[:, None]
    ).view(np.uint64)


class HammingIndex:
    """An index for finding all fingerprints within Hamming distance `radius` of a query.

    Fingerprints are split into bit blocks. Two fingerprints within the radius differ by at most
    ``radius // blocks`` bits in at least one block, so each block is indexed under every value within
    that distance.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for low, high in pairwise(_BIT_BLOCK_BOUNDARIES):
            flip_masks = np.arange(2 ** (high - low), dtype=np.uint16)
            flip_masks = flip_masks[
                np.bitwise_count(flip_masks)
                <= radius // (len(_BIT_BLOCK_BOUNDARIES) - 1)
            ]
            keys = (
                _extract_bits(fingerprints, low, high)[:, None] ^ flip_masks
            ).ravel()
            order = np.argsort(keys)
            self._tables.append(
                (low, high, keys[order], (order // len(flip_masks)).astype(np.int32))
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and fingerprint indices of all matching pairs, sorted by query index."""
        pairs = []
        for low, high, keys, postings in self._tables:
            query_keys = _extract_bits(queries, low, high)
            starts = np.searchsorted(keys, query_keys)
            counts = np.searchsorted(keys, query_keys, "right") - starts
            query_indices = np.repeat(np.arange(len(queries)), counts)
            candidate_indices = postings[concat_ranges(starts, counts)]
            within_radius = (
                np.bitwise_count(
                    queries[query_indices] ^ self._fingerprints[candidate_indices]
                )
                <= self._radius
            )
            pairs.append(
                query_indices[within_radius] * len(self._fingerprints)
                + candidate_indices[within_radius]
            )
        return np.divmod(np.unique(np.concatenate(pairs)), len(self._fingerprints))


@dataclass(frozen=True)
class _LengthBucket:
    """Benchmark `items` with the same length in `words`. A match requires at least `least_hits` shared shingles."""

    words: int
    items: np.ndarray
    least_hits: int
    index: HammingIndex


class _BenchmarkMatcher:
    """Indexes one block of benchmark items and matches chunks of documents against it."""

    def __init__(self, items: Sequence[Row], rules: MatchRules):
        self._rules = rules
        self._item_ids = [item.item_id for item in items]
        words = Words.loose(pa.array([item.text for item in items], pa.string()))
        shingle_sets = words.sized_shingles(rules.shingle_words).as_sets()
        self._weights = [
            dict(zip(row.tolist(), shingle_lengths(row).tolist()))
            for row in shingle_sets.rows()
        ]
        self._present = np.zeros(_PRESENCE_FILTER_SIZE, bool)
        self._present[shingle_sets.values & (_PRESENCE_FILTER_SIZE - 1)] = True
        self._classes = []
        for length in np.unique(words.counts[words.counts > 0]).tolist():
            item_indices = np.flatnonzero(words.counts == length)
            starts = start_offsets(words.counts)[item_indices]
            index = HammingIndex(
                simhashes(words.hashes, starts, starts + length), rules.radius
            )
            min_hits = min(
                _min_required_shingles(self._weights[item].values(), rules.threshold)
                for item in item_indices
            )
            self._classes.append(_LengthBucket(length, item_indices, min_hits, index))

    def run(self, chunk: pa.RecordBatch) -> list:
        """Return the best match per document and item, as the columns of `_MATCHES_SCHEMA`."""
        best_matches: dict[tuple[int, int], tuple[float, int, int]] = {}
        for row, item, start, end, shingles in self._candidates(
            Words.loose(chunk["text"])
        ):
            similarity = _verified_similarity(
                shingles, self._weights[item], self._rules.threshold
            )
            if similarity and (
                (row, item) not in best_matches
                or similarity > best_matches[row, item][0]
            ):
                best_matches[row, item] = similarity, start, end
        doc_ids = chunk["doc_id"].take(
            pa.array([row for row, _ in best_matches], pa.int64())
        )
        window_columns = [
            [window[field] for window in best_matches.values()] for field in range(3)
        ]
        return [
            doc_ids,
            [self._item_ids[item] for _, item in best_matches],
            *window_columns,
        ]

    def _candidates(
        self, words: Words
    ) -> Iterator[tuple[int, int, int, int, np.ndarray]]:
        """Yield (row, item, start word, end word, shingles) for each window within an item's Hamming radius."""
        shingles = words.sized_shingles(self._rules.shingle_words)
        hits = np.flatnonzero(
            self._present[shingles.values & (_PRESENCE_FILTER_SIZE - 1)]
        )
        hits = Ragged(hits, shingles.count_per_row(hits))
        word_offsets = start_offsets(words.counts)
        shingle_offsets = shingles.starts
        for bucket in self._classes:
            window_size = max(bucket.words - self._rules.shingle_words + 1, 1)
            all_rows, all_starts = _windows_with_hits(
                shingles, hits, window_size, bucket.least_hits
            )
            for offset in range(0, len(all_rows), _WINDOW_BATCH_SIZE):
                rows, starts = (
                    values[offset : offset + _WINDOW_BATCH_SIZE]
                    for values in (all_rows, all_starts)
                )
                ends = np.minimum(starts + bucket.words, words.counts[rows])
                fingerprints = simhashes(
                    words.hashes, word_offsets[rows] + starts, word_offsets[rows] + ends
                )
                window_indices, bucket_positions = bucket.index.search(fingerprints)
                shingle_starts = shingle_offsets[rows] + starts
                windows = np.column_stack(
                    [
                        rows,
                        starts,
                        ends,
                        shingle_starts,
                        shingle_starts + np.minimum(window_size, shingles.counts[rows]),
                    ]
                )
                for (row, start, end, shingle_start, shingle_end), item in zip(
                    windows[window_indices].tolist(),
                    bucket.items[bucket_positions].tolist(),
                ):
                    yield row, item, start, end, shingles.values[
                        shingle_start:shingle_end
                    ]


def _verified_similarity(
    window_shingles: np.ndarray, item_weights: dict[int, int], threshold: float
) -> float | None:
    """Return the weighted Jaccard similarity of a window's and an item's shingles, or None if below `threshold`."""
    shared_weight = sum(
        map(item_weights.get, item_weights.keys() & window_shingles.tolist())
    )
    item_total = sum(item_weights.values())
    if shared_weight / item_total < threshold:
        return None
    similarity = shared_weight / (
        item_total
        + int(shingle_lengths(np.unique(window_shingles)).sum())
        - shared_weight
    )
    return similarity if similarity >= threshold else None


def _min_required_shingles(weights: Iterable[int], threshold: float) -> int:
    """Return the minimum number of shingles needed to reach a `threshold` fraction of an item's total weight."""
    cumulative_weights = np.cumsum(sorted(weights, reverse=True))
    return (
        int(np.searchsorted(cumulative_weights / cumulative_weights[-1], threshold)) + 1
    )


def _windows_with_hits(
    shingles: Ragged, hits: Ragged, window_size: int, min_hits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and start offset of every window of `window_size` shingles with at least `min_hits` hits.

    Hits are the positions of shingles that may occur in the benchmark. Windows with fewer hits cannot
    pass verification, so pruning them before fingerprinting does not affect the results.
    """
    n_hit_runs = max(len(hits.values) - min_hits + 1, 0)
    hit_rows = hits.owners
    rows = hit_rows[:n_hit_runs]
    first_hits = hits.values[:n_hit_runs]
    last_hits = hits.values[min_hits - 1 :]
    dense_runs = np.flatnonzero(
        (last_hits - first_hits < window_size) & (rows == hit_rows[min_hits - 1 :])
    )
    rows, row_offsets = rows[dense_runs], shingles.starts[rows[dense_runs]]
    # Emit each window only for its first hit, to avoid duplicates.
    previous_hits = np.append(-1, hits.values)[dense_runs]
    min_starts = np.maximum(
        np.maximum(last_hits[dense_runs] - window_size, previous_hits)
        + 1
        - row_offsets,
        0,
    )
    max_starts = np.minimum(
        first_hits[dense_runs] - row_offsets,
        np.maximum(shingles.counts[rows] - window_size, 0),
    )
    counts = np.maximum(max_starts - min_starts + 1, 0)
    return np.repeat(rows, counts), concat_ranges(min_starts, counts)


def _extract_bits(fingerprints: np.ndarray, low: int, high: int) -> np.ndarray:
    return ((fingerprints >> low) & (2 ** (high - low) - 1)).astype(np.uint16)


def _iter_benchmark_blocks(items: DataFrame) -> Iterator[list[Row]]:
    block, n_chars = [], 0
    for item in items.toLocalIterator():
        block.append(item)
        n_chars += len(item.text)
        if len(block) >= BLOCK_ITEMS or n_chars >= BLOCK_CHARS:
            yield block
            block, n_chars = [], 0
    if block:
        yield block
