"""Tests for exact top-k search against a brute-force, all-pairs reference."""

from unittest import mock

import numpy as np
import pytest

from tapefit.functions.literals import create_local_dataframe
from tapefit.llm import queries, vector_search
from tapefit.llm.vector_search import (
    TopKAccumulator,
    Page,
    build_approximation_file,
    search_top_k,
)
from tests.llm.support import (
    run_reference_sql,
    collect_sorted_tuples,
    with_conflicting_columns,
    write_data_folder,
)
from tests.support import assert_same_rows


def table(spark, rows, element_type="bigint"):
    return create_local_dataframe(
        spark, list(rows), f"vec_id bigint, vector array<{element_type}>"
    )


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = (vectors @ vectors[query_id]).tolist()
        ranked = sorted(
            (-score, candidate_id)
            for candidate_id, score in enumerate(scores)
            if candidate_id != query_id
        )
        for rank, (negated_score, candidate_id) in enumerate(ranked[:k], 1):
            yield query_id, rank, candidate_id, -negated_score


def test_query_matches_reference_sql(spark, sample_data):
    result_df = queries.top_inner_products(spark, sample_data)
    assert_same_rows(result_df, run_reference_sql(sample_data, "top_inner_products"))


@pytest.mark.parametrize(("spread", "n_cells"), [(2, 2), (100, 8), (10**9, 256)])
def test_handles_ties_and_duplicates_across_pages_and_query_blocks(
    spark, monkeypatch, spread, n_cells
):
    monkeypatch.setattr(vector_search, "PAGE_VECTORS", 64)
    vectors = np.random.default_rng(1).integers(-spread, spread, (600, 6))
    vectors[::3] = vectors[0]
    vectors_df = with_conflicting_columns(
        table(spark, enumerate(vectors)), "score", "query_id"
    ).repartition(3)
    pages_df = build_approximation_file(vectors_df, n_cells)
    result_df = search_top_k(
        pages_df, vectors_df.filter("vec_id % 10 = 0"), k=7, block_bytes=1500
    )
    assert collect_sorted_tuples(result_df) == list(
        brute_force_top_k(vectors, range(0, 600, 10), 7)
    )


def test_floating_point_vectors_are_scored_in_double_precision(spark):
    vectors = np.random.default_rng(2).normal(size=(300, 9))
    vectors_df = table(spark, enumerate(vectors), "double")
    result_df = search_top_k(
        build_approximation_file(vectors_df), vectors_df.filter("vec_id < 20"), k=3
    )
    assert_same_rows(result_df, list(brute_force_top_k(vectors, range(20), 3)))


def test_score_bounds_hold_and_prune_most_exact_reads(spark):
    vectors = np.random.default_rng(3).integers(-100, 100, (3000, 32))
    pages_df = build_approximation_file(table(spark, enumerate(vectors)).coalesce(1))
    page = Page(pages_df.toArrow().to_batches()[0], 0)
    [lower], [upper] = page.bounds(vectors[:1])
    scores = page.exact @ vectors[0]
    assert (lower <= scores).all() and (scores <= upper).all()

    exact_vectors, page.exact = page.exact, mock.MagicMock()
    page.exact.__getitem__.side_effect = exact_vectors.__getitem__
    top_k = TopKAccumulator(5)
    top_k.refine(page, vectors[0], upper, -np.inf)
    assert top_k.scores.tolist() == sorted(scores, reverse=True)[:5]
    assert (
        sum(len(call.args[0]) for call in page.exact.__getitem__.call_args_list) < 100
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    rows = [(0, [1.0, -0.001]), (50, None), (100, [np.nan, 1.0]), (150, [None, 1.0])]
    rows += [
        (1, [np.inf, 1.0]),
        (2, [0.0, 0.0]),
        (3, [0.5]),
        (4, []),
        (None, [9.0, 9.0]),
    ]
    rows += [(5, [-1.0, 1.0]), (5, [-1.0, 1.0]), rows[0]]
    embeddings_df = create_local_dataframe(
        spark, rows, "vec_id bigint, embedding array<float>"
    )
    folder = write_data_folder(
        tmp_path, embeddings=with_conflicting_columns(embeddings_df, "vector")
    )
    assert collect_sorted_tuples(queries.top_inner_products(spark, folder)) == [
        (0, 1, 3, 256 * 128),
        (0, 2, 2, 0),
        (0, 3, 4, 0),
        (0, 4, 5, -256 * 256 - 256),
        (0, 5, 5, -256 * 256 - 256),
    ]


def test_returns_no_rows_without_candidates_or_queries(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(0, [1])])
    for vectors_df, queries_df in (
        (empty_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert (
            search_top_k(build_approximation_file(vectors_df), queries_df).collect()
            == []
        )
