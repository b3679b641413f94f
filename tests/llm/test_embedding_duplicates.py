"""Tests comparing embedding near-duplicate detection with all-pairs cosine similarity."""

import numpy as np
import pytest

from tapefit.functions.literals import create_local_dataframe
from tapefit.llm import queries
from tapefit.llm.embedding_duplicates import (
    cluster_embeddings,
    fit_hasher,
    learn_rotation,
)
from tests.llm.support import (
    find_connected_components,
    collect_sorted_tuples,
    with_conflicting_columns,
)

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    """Return random vectors with exactly the given cosine similarity to the unit `vectors`."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalise(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def table(spark, vectors, labels):
    return create_local_dataframe(
        spark, list(zip(range(len(labels)), vectors, labels)), SCHEMA
    )


@pytest.mark.parametrize("shift", [0, 1.5], ids=["isotropic", "in a narrow cone"])
def test_high_recall_at_threshold_with_no_false_positives(spark, shift):
    rng = np.random.default_rng(1)
    base = normalise(rng.normal(size=(2000, 64)) + shift)
    vectors = [
        *base,
        *make_vectors_at_cosine(rng, base[:1000], 0.98001),
        *make_vectors_at_cosine(rng, base[1000:], 0.97999),
    ]
    rows = cluster_embeddings(table(spark, vectors, [0] * 4000)).collect()
    matched = [row for row in rows if row.n_links]
    assert all(
        row.n_links == 1 and row.component_id == row.vec_id % 2000 < 1000
        for row in matched
    )
    assert len(matched) / 2000 >= 0.98


@pytest.mark.parametrize("chunk_items", [1024, 16])
def test_dense_clusters_and_chains_match_brute_force(spark, chunk_items):
    rng = np.random.default_rng(2)
    base = normalise(rng.normal(size=(100, 48)))
    chain = [base[1]]
    while len(chain) < 25:
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.988))
    cluster = make_vectors_at_cosine(rng, np.tile(base[0], (120, 1)), 0.995)
    vectors = rng.permutation(np.vstack([base, chain, cluster * 3, [cluster[0]] * 50]))
    labels = (rng.random(len(vectors)) < 0.1).astype(int).tolist()
    cosines = normalise(vectors) @ normalise(vectors).T
    components = find_connected_components(
        range(len(labels)),
        lambda a, b: labels[a] == labels[b] and cosines[a, b] >= 0.98,
    )
    result_df = cluster_embeddings(
        table(spark, vectors, labels), chunk_items=chunk_items
    )
    assert collect_sorted_tuples(result_df) == [
        (vec_id, n, root, vec_id == root) for vec_id, (n, root) in components.items()
    ]


def test_invalid_and_incomparable_vectors_have_no_matches(spark):
    valid = [1.0, 2.0, 3.0]
    invalid = [
        None,
        [],
        [0.0, 0.0, -0.0],
        *([1.0, value, 3.0] for value in (None, np.nan, np.inf)),
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid * 2, 10)]
    rows += [
        (30, valid, None),
        (31, valid, None),
        (32, valid, 2),
        (33, [*valid, 0.0], 1),
    ]
    unmatched = [(row[0], 0, row[0], True) for row in rows]
    rows += [(2, valid, 1), (2, valid, 1), (None, valid, 1)]
    rows += [(1, [1e300 * x for x in valid], 1), (3, [1e-300 * x for x in valid], 1)]
    result_df = cluster_embeddings(
        with_conflicting_columns(
            create_local_dataframe(spark, rows, SCHEMA), "vector", "kept"
        )
    )
    matched = [(1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False), (3, 2, 1, False)]
    assert collect_sorted_tuples(result_df) == [
        *matched,
        *unmatched,
        (None, 0, None, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(create_local_dataframe(spark, [], SCHEMA)).collect() == []


def test_query_keeps_dissimilar_vectors(spark, small_data):
    result_df = queries.embedding_near_duplicates(spark, small_data)
    embeddings_df = queries.read_table(spark, small_data, "embeddings")
    assert result_df.filter("kept").count() == embeddings_df.count()


def test_training_reduces_quantisation_error_and_balances_hash_bits():
    rng = np.random.default_rng(3)
    sample = normalise(rng.normal(size=(2000, 32)) * np.linspace(0.2, 2, 32) + 0.3)
    centred = sample - sample.mean(axis=0)
    learned_rotation = learn_rotation(centred, rng)
    random_rotation = np.linalg.qr(rng.normal(size=(32, 32))).Q
    assert learned_rotation @ learned_rotation.T == pytest.approx(np.eye(32))
    assert (
        np.abs(centred @ learned_rotation).sum()
        > 1.02 * np.abs(centred @ random_rotation).sum()
    )
    bits = fit_hasher(sample, 2000, 0.98, 0.99).bits(sample)
    assert bits.mean(axis=0) == pytest.approx(0.5, abs=0.06)
