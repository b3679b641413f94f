"""Near-duplicate detection for embeddings using iterative quantisation (Gong and Lazebnik, 2011).

Learned rotations map each vector to a long, balanced binary code. Each substring of the code is
the key of one hash table (multi-index hashing). Vectors that share a key are candidate pairs, which
are filtered by Hamming distance and then verified by the cosine similarity of the original vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, size, struct, to_json, when, xxhash64

from tapefit.llm.linking import cluster_by_similarity
from tapefit.llm.vectors import is_finite, resize_columns, to_matrix
from tapefit.session import materialise

ROTATION_STEPS = 20
# Key bits beyond the minimum needed to distinguish all vectors, to keep random collisions rare.
SPARE_KEY_BITS = 4
# Centring widens the angles between unit vectors; this cap limits the increase to 50%.
MAX_CENTRE_NORM = 1 / 3


@dataclass(frozen=True)
class BinaryHasher:
    """Hashes vectors to codes of `n_tables` keys. `radius` is the Hamming cutoff for duplicates."""

    centre: np.ndarray
    projection: np.ndarray
    n_tables: int
    radius: float

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        """Return the binary code of each row."""
        return (
            _to_unit_vectors(vectors, len(self.centre)) - self.centre
        ) @ self.projection > 0

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each row's key in every hash table."""
        key_bits = self.projection.shape[1] // self.n_tables
        return self.bits(vectors).reshape(-1, self.n_tables, key_bits) @ (
            1 << np.arange(key_bits)
        )


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.995,
    max_examples: int = 4096,
    chunk_items: int = 1024,
) -> DataFrame:
    """Cluster (vec_id, embedding, label) rows, returning vec_id, n_links, component_id and kept.

    Vectors with the same label and length match if their double-precision cosine similarity is at
    least `threshold`. A pair exactly at the threshold is found with probability `recall`, closer
    pairs with higher probability, and pairs below it never. Rotations are trained on at most
    `max_examples` vectors, but all vectors are indexed. `component_id` is the minimum id in the
    connected component, and `kept` is true for the vector with that id.

    Null, zero, non-finite and unlabelled vectors never match. A vector with a null id never matches
    either; it is kept, with a null component. Rows with the same id are treated as one vector,
    selected by hash, but each produces an output row. Extra columns are ignored, and empty input
    returns an empty result.
    """
    if not (0.5 <= threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be from 0.5 to 1, and recall between 0 and 1")
    vector, label = col("embedding"), col("label")
    is_valid = label.isNotNull() & is_finite(vector) & exists(vector, lambda x: x != 0)
    blocking_key = to_json(struct(label, size(vector).alias("length")))
    item = when(is_valid, struct(blocking_key.alias("kind"), vector.alias("vector")))
    items = embeddings.select(
        col("vec_id").cast("bigint").alias("id"), item.alias("item")
    )
    sample_df = (
        embeddings.filter(is_valid)
        .orderBy(xxhash64("vec_id", vector))
        .limit(max_examples)
    )
    sample = to_matrix(materialise(sample_df.select(vector)).toArrow()[0])
    hasher = fit_hasher(sample, embeddings.count(), threshold, recall)

    def compute_batch_signatures(batch: pa.Array):
        signatures = _compute_signatures(*batch.drop_null().flatten(), hasher)
        valid_mask = batch.is_valid().to_pylist()
        return zip(
            *(next(signatures) if valid else (0, b"", [], 1) for valid in valid_mask)
        )

    def verify_candidates(tile: pa.Table, candidates: np.ndarray) -> np.ndarray:
        blocking_keys, vectors = tile["item"].combine_chunks().flatten()
        blocking_keys = blocking_keys.dictionary_encode().indices.to_numpy()
        vectors = _rescale_vectors(to_matrix(vectors))
        signs = np.where(hasher.bits(vectors), np.float32(1), np.float32(-1))
        distances = (signs.shape[1] - signs @ signs.T) / 2
        matches = (
            candidates
            & (blocking_keys[:, None] == blocking_keys)
            & (distances <= hasher.radius)
        )
        row_mask = matches.any(axis=1)
        col_mask = matches.any(axis=0)
        norms = np.linalg.norm(vectors, axis=1)
        cosines = (
            vectors[row_mask]
            @ vectors[col_mask].T
            / np.outer(norms[row_mask], norms[col_mask])
        )
        matches[np.ix_(row_mask, col_mask)] &= cosines >= threshold
        return matches

    return cluster_by_similarity(
        items, compute_batch_signatures, verify_candidates, chunk_items
    ).selectExpr(
        "id AS vec_id", "n_links", "component_id", "id <=> component_id AS kept"
    )


def fit_hasher(
    sample: np.ndarray, n_vectors: int, threshold: float, recall: float
) -> BinaryHasher:
    """Fit a hasher with enough rotations to index `n_vectors` at the target recall.

    Two vectors differ in a bit with probability angle / pi, which determines the number of tables.
    Each rotation has its own initialisation and random half of the sample, so their bits differ.
    """
    rng = np.random.default_rng(0)
    dim = sample.shape[1]
    unit_vectors = _to_unit_vectors(sample, dim)
    centre = unit_vectors.sum(axis=0) / max(len(sample), 1)
    centre /= max(np.linalg.norm(centre) / MAX_CENTRE_NORM, 1)
    half_chord = math.sqrt((1 - threshold) / 2) / (1 - np.linalg.norm(centre))
    flip_prob = max(2 * math.asin(half_chord) / math.pi, 1e-3)
    key_bits = n_vectors.bit_length() + SPARE_KEY_BITS
    n_tables = math.ceil(
        math.log1p(-recall) / math.log1p(-((1 - flip_prob) ** key_bits))
    )
    n_bits = n_tables * key_bits
    rotations = [
        learn_rotation(unit_vectors[rng.random(len(sample)) < 0.5] - centre, rng)
        for _ in range(math.ceil(n_bits / dim))
    ]
    radius = n_bits * flip_prob + 5 * math.sqrt(n_bits * flip_prob)
    return BinaryHasher(centre, np.hstack(rotations)[:, :n_bits], n_tables, radius)


def learn_rotation(centred: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation by alternating binary quantisation and orthogonal Procrustes updates."""
    rotation, _ = np.linalg.qr(rng.normal(size=(centred.shape[1],) * 2))
    for _ in range(ROTATION_STEPS):
        # Regularise towards the current rotation to stabilise directions the sample does not span.
        u, _, vt = np.linalg.svd(
            centred.T @ np.sign(centred @ rotation) + 1e-6 * rotation
        )
        rotation = u @ vt
    return rotation


def _compute_signatures(
    blocking_keys: pa.Array, vectors: pa.Array, hasher: BinaryHasher
) -> Iterator[tuple]:
    """Yield signature rows. A signature is a table index and key, salted with the blocking key."""
    matrix = to_matrix(vectors)
    table_keys = hasher.keys(matrix) * hasher.n_tables + np.arange(hasher.n_tables)
    lengths = vectors.value_lengths().to_pylist()
    for blocking_key, row, length, row_keys in zip(
        blocking_keys.to_pylist(), matrix, lengths, table_keys
    ):
        digest = xxhash.xxh3_128_digest(blocking_key.encode() + row[:length].tobytes())
        yield length, digest, row_keys ^ (
            xxhash.xxh3_64_intdigest(blocking_key.encode()) >> 1
        ), 1


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast rows to double and scale them to near 1 by powers of two, which preserves cosines."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(float), -exponents)


def _to_unit_vectors(vectors: np.ndarray, dim: int) -> np.ndarray:
    """L2-normalise rows and resize them to `dim`; extra components wrap around and are summed."""
    vectors = _rescale_vectors(vectors)
    n_segments = math.ceil(vectors.shape[1] / dim)
    normalised = resize_columns(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), n_segments * dim
    )
    return normalised.reshape(len(normalised), n_segments, dim).sum(axis=1)
