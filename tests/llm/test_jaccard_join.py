"""Tests comparing the Jaccard similarity join with an all-pairs comparison of shingle sets."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from tapefit.functions.literals import create_local_dataframe
from tapefit.llm import queries
from tapefit.llm.divide_skip import divide_skip, find_similar_pairs
from tapefit.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from tapefit.llm.shingles import shingle_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    make_documents_df,
    generate_mixed_character_texts,
    get_physical_plan,
    generate_text,
    run_reference_sql,
    collect_sorted_tuples,
    with_conflicting_columns,
    write_data_folder,
)
from tests.support import assert_same_rows


def shingles(text, size):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    }


def brute_force_jaccard_clusters(texts, size=5, percent=75):
    sets = [shingles(text, size) for text in texts]

    def is_similar(i, j):
        overlap = len(sets[i] & sets[j])
        return overlap and 100 * overlap >= percent * (
            len(sets[i]) + len(sets[j]) - overlap
        )

    components = find_connected_components(range(len(texts)), is_similar)
    return [
        (doc_id, len(sets[doc_id]), root, n_links)
        for doc_id, (n_links, root) in components.items()
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def make_near_duplicate_corpus():
    """Build a corpus of near-threshold duplicates, a long chain, shared passages and edge cases."""
    rng = random.Random(7)
    base = generate_text(rng, 90)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    unique_words = [f"w{i}" for i in range(400)]
    texts = [apply_random_edits(rng, base, rng.randint(0, 3)) for _ in range(150)]
    texts += [base.upper()] * 60 + [long_text, apply_random_edits(rng, long_text, 400)]
    texts += [f"{passage} {generate_text(rng, rng.randint(0, 40))}" for _ in range(80)]
    texts += [" ".join(unique_words[start : start + 44]) for start in range(0, 300, 5)]
    texts += [" ".join(unique_words[360 : 360 + n_words]) for n_words in (16, 20, 26)]
    texts += [
        *EDGE_CASE_TEXTS,
        "ONE",
        "one\u00a0",
        "É",
        "é",
        "x " * 500,
        "x x x x x",
        "x x x x",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("size", "percent", "chunk_items"), [(5, 75, 1024), (5, 75, 16), (2, 50, 40)]
)
def test_finds_every_similar_pair_exactly_once(spark, size, percent, chunk_items):
    texts = make_near_duplicate_corpus()
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "n_shingles", "cells", "n_links"
    ).repartition(3)
    result_df = cluster_by_jaccard(docs_df, size, percent, chunk_items)
    assert collect_sorted_tuples(result_df) == brute_force_jaccard_clusters(
        texts, size, percent
    )


def test_query_matches_reference_sql(spark, sample_data):
    result_df = queries.shingle_near_duplicates(spark, sample_data)
    assert_same_rows(
        result_df, run_reference_sql(sample_data, "shingle_near_duplicates")
    )
    assert result_df.filter("doc_id != component_id").count() > 50


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [(5, "a b"), (5, "a b"), (3, "A  B"), (None, "a b"), (None, "a b")]
    rows += [(None, "c"), (8, None), (3, "A  B")]
    docs_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id bigint, text string"), "copy_no"
    )
    expected = (
        [(3, 1, 3, 1)] * 2
        + [(5, 1, 3, 1)] * 2
        + [(8, 0, 8, 0)]
        + [(None, 1, None, 0)] * 3
    )
    assert collect_sorted_tuples(cluster_by_jaccard(docs_df)) == expected
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [row[:2] for row in collect_sorted_tuples(deduped_df)] == [
        (3, "A  B"),
        (8, None),
        (None, "a b"),
        (None, "c"),
    ]


def test_deduplication_does_not_shuffle_rows_with_unique_ids(spark, tmp_path):
    texts = [f"text number {i // 2}" for i in range(400)]
    folder = write_data_folder(tmp_path, documents=make_documents_df(spark, texts))
    deduped_df = drop_near_duplicates(queries.read_table(spark, folder, "documents"))
    assert collect_sorted_tuples(deduped_df) == list(enumerate(texts))[::2]
    final_plan = get_physical_plan(deduped_df).partition("== Initial Plan ==")[0]
    unshuffled, _, shuffled = final_plan.partition("Exchange hashpartitioning")
    assert "LeftAnti" in unshuffled and "FileScan" in unshuffled
    assert re.findall(r"PushedFilters: \[(.*?)\]", shuffled) == ["IsNull(doc_id)"]


@pytest.mark.parametrize("size", [1, 3])
def test_shingle_ids_are_consistent_and_collision_free(size):
    texts = generate_mixed_character_texts() + [
        "x" * n + suffix for n in range(70) for suffix in ("", "y", "\0", " z")
    ]
    shingle_ids = shingle_sets(pa.array(texts, pa.binary()), size)
    expected_sets = [shingles(text, size) for text in texts]
    assert list(map(len, shingle_ids)) == list(map(len, expected_sets))
    counts = Counter(
        shingle for doc_shingles in expected_sets for shingle in doc_shingles
    )
    assert sorted(Counter(np.concatenate(shingle_ids)).values()) == sorted(
        counts.values()
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_jaccard(make_documents_df(spark, [])).collect() == []


@settings(deadline=None, database=None)
@given(
    lists=some.lists(
        some.tuples(
            some.sets(some.integers(0, 25), min_size=1).map(sorted), some.integers(1, 4)
        ),
        min_size=1,
    ),
    least=some.integers(1, 14),
    first=some.integers(0, 10),
)
def test_divide_skip_matches_brute_force_counts(lists, least, first):
    totals = Counter(
        doc_id for postings, weight in lists for doc_id in postings * weight
    )
    expected = sorted(
        (doc_id, n) for doc_id, n in totals.items() if n >= least and doc_id >= first
    )
    lists.sort(key=lambda entry: -len(entry[0]))
    assert list(divide_skip(lists, least, first)) == expected


@pytest.mark.parametrize("share", [0.4, 0.6, 0.85, 0.97])
def test_complemented_posting_lists_preserve_matches(share):
    membership = np.random.default_rng(2).random((60, 40)) < share
    overlap = membership.astype(int) @ membership.T
    sizes = membership.sum(axis=1)
    candidate_mask = np.triu(np.ones((60, 60), bool), 1)
    for percent in (30, 50, 75, 95, 100):
        expected = candidate_mask & (
            100 * overlap >= percent * (sizes[:, None] + sizes - overlap)
        )
        assert (
            find_similar_pairs(
                list(map(np.flatnonzero, membership)), candidate_mask, percent
            )
            == expected
        ).all()
