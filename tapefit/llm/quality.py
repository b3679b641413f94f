"""Document quality scoring with weighted k-nearest neighbours (k-NN) in a latent semantic space.

Features are hashed byte bigrams, which capture spelling, case and symbols, plus word and line
repetition histograms. They are weighted by TF-IDF and reduced with a truncated SVD.
"""

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from tapefit.llm.tasks import with_batch_columns, text_bytes
from tapefit.session import materialise

PAIR_BITS = 10
REPEAT_CLASSES = 8
N_TERMS = (1 << PAIR_BITS) + 2 * REPEAT_CLASSES
PRODUCTS_PER_BLOCK = 1 << 20

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityModel:
    """The projection from term weights to the latent space, and labelled unit vectors in it."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 64,
    label_col: str = "quality",
) -> QualityModel:
    """Fit the model on a hash-based sample of at most `max_examples` labelled documents.

    `docs` has `doc_id` and `text`; `labels` has `doc_id` and a label of 0 or 1. Null ids, null
    labels and blank texts are ignored. Multiple labels for a document are averaged, and documents
    are deduplicated by keeping the lexicographically greatest text.
    """
    mean_labels = (
        labels.groupBy("doc_id")
        .agg(avg(col(label_col).cast("double")).alias("label"))
        .dropna()
    )
    matched_labels = mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = materialise(
        matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )

    def extract_features(texts: pa.Array):
        return (
            [
                row.tobytes() if row.any() else None
                for row in compute_term_weights(texts.to_pylist())
            ],
        )

    features = with_batch_columns(
        examples, text_bytes("text"), "terms binary", lambda: extract_features
    )
    sample = (
        features.select("doc_id", "label", "terms").dropna().toArrow().sort_by("doc_id")
    )
    terms = np.frombuffer(b"".join(sample["terms"].to_pylist()), np.float32).reshape(
        -1, N_TERMS
    )
    if not len(terms):
        logger.warning(
            "no labelled document was found, so the quality model rejects no text"
        )

    idf = (1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))).astype(
        "f4"
    )
    tfidf = _normalise_rows(terms * idf)
    _, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    projection = idf[:, None] * eigenvectors[:, -min(dimensions, max(len(terms), 1)) :]
    return QualityModel(
        projection, _normalise_rows(terms @ projection), sample["label"].to_numpy()
    )


def score_quality(
    docs: DataFrame, model: QualityModel, n_neighbours: int = 9, text_col: str = "text"
) -> DataFrame:
    """Add `score`, from 0 to 1: the similarity-weighted mean label of the nearest neighbours.

    The full text is compared with every training example. Weights are 1 / (1 - cosine), so a few
    close neighbours outweigh many distant ones. All ties with the k-th neighbour are included. A
    null or blank text scores 0; any other text scores 1 if the model has no examples. All rows are
    preserved, including duplicates, and an existing `score` column is replaced. Needs no shuffle.
    """
    sc = docs.sparkSession.sparkContext
    broadcast_model = sc.broadcast((model.projection, model.vectors, model.labels))

    def score_batch(texts: pa.Array):
        projection, vectors, labels = broadcast_model.value
        scores = np.zeros(len(texts))
        block_size = max(PRODUCTS_PER_BLOCK // max(len(vectors), N_TERMS), 1)
        for start in range(0, len(texts), block_size):
            terms = compute_term_weights(texts[start : start + block_size].to_pylist())
            similarities = _normalise_rows(terms @ projection) @ vectors.T
            knn_scores = (
                weighted_knn_scores(similarities, labels, n_neighbours)
                if len(labels)
                else 1
            )
            scores[start : start + block_size] = knn_scores * terms.any(axis=1)
        return (scores,)

    return with_batch_columns(
        docs, text_bytes(text_col), "score double", lambda: score_batch
    )


def compute_term_weights(texts: Sequence[bytes]) -> np.ndarray:
    """Return square roots of term frequencies, normalised per feature group; 0 for blank texts."""
    weights = np.zeros((len(texts), N_TERMS), np.float32)
    for row, text in zip(weights, texts):
        if words := text.split():
            codes = np.frombuffer(b" " + text, np.uint8).astype(np.uint32)
            bigram_hashes = (codes[:-1] << 8 | codes[1:]) * np.uint32(0x9E3779B1) >> (
                32 - PAIR_BITS
            )
            bigram_freqs = np.bincount(bigram_hashes, minlength=1 << PAIR_BITS) / len(
                bigram_hashes
            )
            lines = [line for line in text.splitlines() if line]
            row[:] = np.concatenate(
                [
                    bigram_freqs,
                    _repetition_histogram(words),
                    _repetition_histogram(lines) / 4,
                ]
            )
    return np.sqrt(weights)


def weighted_knn_scores(
    similarities: np.ndarray, labels: np.ndarray, n_neighbours: int
) -> np.ndarray:
    """Return the nearest neighbours' weighted mean label for each row of cosine similarities."""
    kth_index = max(len(labels) - n_neighbours, 0)
    thresholds = np.partition(similarities, kth_index, axis=1)[:, [kth_index]]
    rows, neighbours = np.divmod(
        np.flatnonzero(similarities >= thresholds), len(labels)
    )
    weights = 1 / np.maximum(1 - similarities[rows, neighbours].astype(float), 1e-3)
    return np.bincount(rows, weights * labels[neighbours]) / np.bincount(rows, weights)


def _repetition_histogram(items: list[bytes]) -> np.ndarray:
    """Return the fraction of items in each repetition rate bucket: over 1/2, 1/4, 1/8 and so on."""
    counts = np.fromiter(Counter(items).values(), float)
    repetition_rates = np.maximum(
        (counts - 1) / len(items), 0.5 ** (REPEAT_CLASSES - 1)
    )
    return np.bincount(
        (-np.log2(repetition_rates)).astype(int), counts, REPEAT_CLASSES
    ) / len(items)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
