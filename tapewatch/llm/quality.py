"""Compression-based text quality classifier.

One Zstandard dictionary is trained on text labelled good and another on text labelled bad. The normalised
difference between a text's two compressed sizes is calibrated to the probability that the text is good.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from tapewatch.llm.steps import map_texts, sanitize_text, store
from tapewatch.sources.scratch import release

# Minimum score for a document to be classified as good and kept.
CUTOFF = 0.5

_COMPRESSION_LEVEL = 3
# Compress in fixed-size windows; otherwise a long text's own history would outweigh the dictionary.
_WINDOW_BYTES = 4096
_TRAINING_PIECE_BYTES = 1024
_FOLDS = 2
_RIDGE_PENALTY = 0.1
_MAX_NEWTON_STEPS = 200


@dataclass(frozen=True)
class Dictionaries:
    """A pair of compression dictionaries, trained on bad and good text."""

    bad: bytes
    good: bytes

    @classmethod
    def train(
        cls, excerpts: Sequence[str], labels: Sequence[int], size: int
    ) -> "Dictionaries":
        """Train one dictionary per class. Lines shared across excerpts are dropped so boilerplate cannot bias scores."""
        line_counts = Counter(
            line for excerpt in set(excerpts) for line in set(excerpt.split("\n"))
        )
        samples_by_label: tuple[list[bytes], ...] = ([], [])
        for excerpt, label in dict.fromkeys(zip(excerpts, labels)):
            unique_text = "\n".join(
                line for line in excerpt.split("\n") if line_counts[line] == 1
            )
            samples_by_label[label].extend(
                _windows(unique_text.encode(), _TRAINING_PIECE_BYTES)
            )
        return cls(*(_train_dictionary(samples, size) for samples in samples_by_label))

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Compute two features per full text: the normalised size difference and the log of the worse compression ratio.

        Highly repetitive text compresses well with either dictionary, so the difference carries little signal.
        The ratio lets the calibration distinguish this case from text that matches both classes equally.
        """
        compressors = [
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(content),
                write_content_size=False,
                write_dict_id=False,
            )
            for content in (self.bad, self.good)
        ]
        sizes = np.ones((len(texts), 3))
        for row, text in enumerate(texts.cast(pa.binary())):
            if windows := _windows(text.as_py(), _WINDOW_BYTES):
                compressed_sizes = (
                    sum(map(len, map(compressor.compress, windows)))
                    for compressor in compressors
                )
                sizes[row] = sum(map(len, windows)), *compressed_sizes
        uncompressed, bad, good = sizes.T
        return np.column_stack(
            [
                (bad - good) / (bad + good),
                np.log(np.minimum(np.maximum(bad, good) / uncompressed, 1)),
            ]
        )


@dataclass(frozen=True)
class QualityModel:
    """One dictionary pair per fold, with a logistic regression over their averaged features."""

    dictionaries: tuple[Dictionaries, ...]
    intercept: float
    slopes: tuple[float, ...]
    good_share: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good, based only on its full content.

        Null and empty texts carry no signal, so they get the training sample's class prior, `good_share`.
        """

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            features = np.mean(
                [pair.evidence(texts) for pair in self.dictionaries], axis=0
            )
            probabilities = _logistic(self.intercept + features @ self.slopes)
            return pc.if_else(pc.equal(texts, ""), self.good_share, probabilities)

        return quality_score(sanitize_text(text))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 6000,
    excerpt_chars: int = 2048,
    dictionary_bytes: int = 2**15,
) -> QualityModel:
    """Train a model on the documents whose doc_id has a `quality` of 0 or 1 in `labels`.

    Uses a deterministic sample of at most `sample_rows` documents. The dictionaries are trained on an
    excerpt of `excerpt_chars` characters from a random offset in each; no other text is collected to
    the driver. The logistic regression is fitted on out-of-fold features of the full texts.

    Null ids, null or invalid labels, and null or empty texts are skipped. With no examples, every text
    scores 0.5. With only one class, every text is assigned that class. Other columns are ignored.
    """
    valid_labels = labels.where("quality IN (0, 1)").select(
        "doc_id", col("quality").cast("int")
    )
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = store(
        valid_labels.orderBy(xxhash64("doc_id"), "quality").limit(sample_rows)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .where("text <> ''")
    )
    # Deduplicate texts and assign folds by text hash to prevent leakage between folds.
    sample = (
        sample.select("quality", sanitize_text("text").alias("text"))
        .distinct()
        .withColumn("draw", xxhash64("text"))
    )
    sample = store(sample.withColumn("fold", pmod("draw", lit(_FOLDS))))

    def collect_sorted(df: DataFrame) -> pa.Table:
        return df.orderBy("draw", "quality").limit(sample_rows).toArrow()

    start_expr = f"1 + pmod(draw, greatest(length(text) - {excerpt_chars}, 0) + 1)"
    excerpt_expr = f"substring(text, {start_expr}, {excerpt_chars}) AS excerpt"
    excerpts = collect_sorted(
        sample.selectExpr("draw", "quality", "fold", excerpt_expr)
    ).to_pylist()

    def train_excluding_fold(fold: int) -> Dictionaries:
        rows = [row for row in excerpts if row["fold"] != fold]
        return Dictionaries.train(
            [row["excerpt"] for row in rows],
            [row["quality"] for row in rows],
            dictionary_bytes,
        )

    fold_dictionaries = tuple(map(train_excluding_fold, range(_FOLDS)))

    def compute_out_of_fold_features(chunk: pa.RecordBatch) -> list:
        features = np.empty((len(chunk), 2))
        for fold, dictionaries in enumerate(fold_dictionaries):
            in_fold = chunk["fold"].to_numpy() == fold
            features[in_fold] = dictionaries.evidence(chunk["text"].filter(in_fold))
        return [chunk["draw"], chunk["quality"], *features.T]

    feature_table = collect_sorted(
        map_texts(
            sample,
            compute_out_of_fold_features,
            "draw bigint, quality int, difference double, ratio double",
        )
    )
    release(sampled_labels, sample)
    is_good = feature_table["quality"].to_numpy()
    intercept, slopes = _calibrate(
        np.column_stack([feature_table["difference"], feature_table["ratio"]]), is_good
    )
    return QualityModel(
        fold_dictionaries,
        intercept,
        slopes,
        float(is_good.sum() + 1) / (len(is_good) + 2),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if score >= `CUTOFF`, else 0) for every row, regardless of doc_id."""
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (col("score") >= CUTOFF).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, cutoff: float = CUTOFF
) -> DataFrame:
    """Keep rows scoring at least `cutoff`, preserving all columns. Does not shuffle."""
    return docs.where(model.score("text") >= cutoff)


def _windows(text: bytes, size: int) -> list[bytes]:
    return [text[start : start + size] for start in range(0, len(text), size)]


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, samples, k=64, d=6, split_point=1.0, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so fall back to using them as a raw-content dictionary.
        return b"".join(samples)[:size]


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _calibrate(
    features: np.ndarray, is_good: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit a ridge logistic regression with Newton's method and return its intercept and slopes."""
    n_good = int(is_good.sum())
    n_bad = int((1 - is_good).sum())
    if not n_good or not n_bad:
        return float(np.log((n_good + 1) / (n_bad + 1))), (0.0,) * features.shape[1]
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 1e-3)
    inputs = np.column_stack([np.ones(len(is_good)), (features - mean) / std])
    weights = np.zeros(inputs.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = _logistic(inputs @ weights)
        hessian = (
            inputs.T * probabilities * (1 - probabilities)
        ) @ inputs + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, inputs.T @ (probabilities - is_good) + _RIDGE_PENALTY * weights
        )
        weights -= step / max(1, np.linalg.norm(step))
        if np.linalg.norm(step) < 1e-8:
            slopes = weights[1:] / std
            return float(weights[0] - slopes @ mean), tuple(slopes.tolist())
    raise ArithmeticError("the calibration did not converge")
