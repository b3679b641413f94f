"""Tests for the linear-model jobs against per-model reference fits and worked examples."""

from collections import defaultdict

import numpy as np
import pytest

from tapefit.numerics import linear
from tapefit.plans import dated_runs, model_upkeep, preparation, role_features
from tapefit.statements import load_sql_statement
from tapefit.streaming import observation_streams, page_streams
from tests import brute_force as plain
from tests.brute_force import (
    load_history_matrices,
    fit_linear_models,
    root,
    snap_to_zero,
)
from tests.support import (
    assert_same_rows,
    make_observation_lines,
    sql,
    stated,
    to_pandas,
    parse_utc,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("run_plans")


def test_role_regressions(spark, data):
    query = f"""WITH cells AS ({load_sql_statement("prepare_role_matrices")})
        SELECT ticker, targets.column_name, obs_date, inputs.column_name AS input_name,
            inputs.cell_value AS x, targets.cell_value AS y
        FROM cells AS inputs JOIN cells AS targets USING (ticker, obs_date)
        WHERE inputs.side = 'input' AND targets.side = 'target'"""
    expected = [
        (*matrix.key, name, matrix.n_train, snap_to_zero(weight, 1e-6), root(r2))
        for matrix, (weights, _), r2 in fit_linear_models(
            plain.matrices_of(data, query)
        )
        for name, weight in zip(matrix.names, weights)
    ]
    assert_same_rows(role_features.role_regressions(spark, data), expected)


def test_monthly_model_backfill(spark, data):
    expected = [
        (
            *matrix.key,
            name,
            matrix.n_train,
            matrix.n_test,
            snap_to_zero(weight, 1e-6),
            root(r2),
        )
        for matrix, (weights, _), r2 in fit_linear_models(
            plain.load_month_matrices(data)
        )
        for name, weight in zip(matrix.names, weights)
    ]
    assert_same_rows(model_upkeep.monthly_model_backfill(spark, data), expected)


def test_stream_model_refresh(spark, data):
    expected = [
        (*matrix.key, len(matrix.names), matrix.n_train, matrix.n_test, root(r2))
        for matrix, _, r2 in fit_linear_models(plain.load_month_matrices(data))
    ]
    assert_same_rows(observation_streams.stream_model_refresh(spark, data), expected)


def test_refit_changed_tickers(spark, data):
    observations = stated(data, "load_observations").to_pandas()
    changed_tickers = set(
        observations.ticker[observations.saved_at >= parse_utc("2021-10-01")]
    )
    expected = [
        (
            *matrix.key,
            name,
            matrix.key[0] in changed_tickers,
            matrix.n_train,
            snap_to_zero(weight),
            root(r2),
        )
        for matrix, (weights, _), r2 in fit_linear_models(load_history_matrices(data))
        for name, weight in zip(matrix.names, weights)
    ]
    assert {row[3] for row in expected} == {True, False}
    assert_same_rows(dated_runs.refit_changed_tickers(spark, data), expected)


def test_pages_to_leaderboard(spark, data):
    page_observations_sql = f"""SELECT *, record_no AS row_id,
            strptime(right(ticker_date, 8), '%Y%m%d')::DATE AS obs_date
        FROM ({load_sql_statement("collect_month_observations")}) WHERE file_month = '202110'"""
    query = load_sql_statement("prepare_target_matrices").replace(
        load_sql_statement("load_observations"), page_observations_sql
    )
    expected = [
        (
            *matrix.key,
            name,
            len(matrix.y),
            root(r2),
            snap_to_zero(weight, 1e-6),
            abs(snap_to_zero(weight, 1e-6)),
        )
        for matrix, (weights, _), r2 in fit_linear_models(
            plain.matrices_of(data, query)
        )
        for name, weight in zip(matrix.names, weights)
        if r2 is not None and 0 < root(r2) < 1 - 1e-9
    ]
    assert expected
    assert_same_rows(dated_runs.pages_to_leaderboard(spark, data), expected)


def test_collect_and_fit_history(spark, data):
    page_observations_sql = f"""SELECT *, record_no + 1e19::HUGEINT AS row_id,
            strptime(right(ticker_date, 8), '%Y%m%d')::DATE AS obs_date
        FROM ({load_sql_statement("collect_month_observations")})"""
    page_observations_sql = page_observations_sql.replace(
        "FROM scanner_pages",
        "FROM (FROM scanner_pages WHERE page_date <= '2021-11-03')",
    )
    history_sql = f"""{page_observations_sql} UNION ALL BY NAME
        FROM ({load_sql_statement("replace_month_downloads")})
        ANTI JOIN ({page_observations_sql}) USING (ticker, file_month)"""
    query = load_sql_statement("prepare_target_matrices").replace(
        load_sql_statement("load_observations"), history_sql
    )
    page_observations = sql(data, page_observations_sql).to_pandas()
    page_dates_by_ticker = page_observations.groupby("ticker").obs_date.agg(set)
    expected = [
        (*matrix.key, name, f"{matrix.dates[0]:%Y%m}", matrix.dates[-1])
        + (
            len(
                page_dates_by_ticker.get(matrix.key[0], set()).intersection(
                    matrix.dates
                )
            ),
        )
        + (matrix.n_train, matrix.n_test, snap_to_zero(weight, 1e-6), root(r2))
        for matrix, (weights, _), r2 in fit_linear_models(
            plain.matrices_of(data, query)
        )
        for name, weight in zip(matrix.names, weights)
    ]
    assert {row[5] > 0 for row in expected} == {True, False}
    assert_same_rows(dated_runs.collect_and_fit_history(spark, data), expected)


def compute_expected_page_scores(data):
    """Score each allowed page with its ticker's models whose data ends before the page date."""
    inputs_by_target = defaultdict(set)
    for pair in stated(data, "catalog_pairs").to_pylist():
        inputs_by_target[pair["target_name"]].add(pair["input_name"])
    pages_by_ticker = defaultdict(lambda: defaultdict(list))
    for record in stated(data, "allowed_records").sort_by("record_no").to_pylist():
        pages_by_ticker[record["ticker"]][
            record["fetch_id"], record["page_date"]
        ].append(record)

    for matrix, (weights, intercept), _ in fit_linear_models(
        load_history_matrices(data)
    ):
        ticker, target = matrix.key
        for (fetch_id, page_date), records in pages_by_ticker[ticker].items():
            last_alert_values = {
                record["field_name"]: record["alert_value"] for record in records
            }
            first_filter_values = {
                record["field_name"]: record["value1"] for record in reversed(records)
            }
            if (
                page_date > matrix.dates[-1]
                and inputs_by_target[target] & last_alert_values.keys()
            ):
                x = plain.scale(
                    np.array(
                        [last_alert_values.get(name) or 0 for name in matrix.names]
                    ),
                    matrix.x,
                )
                predicted = plain.unscale(x @ weights + intercept, matrix.y)
                actual = first_filter_values.get(target.removesuffix("_Max"))
                is_comparable = actual is not None and matrix.y.min() < matrix.y.max()
                scaled_residual = (
                    (actual - predicted) / matrix.y.std() if is_comparable else None
                )
                is_outlier = bool(is_comparable and abs(scaled_residual) > 3)
                yield fetch_id, target, ticker, page_date, predicted, actual, scaled_residual, is_outlier


def test_stream_page_scoring(spark, data):
    assert_same_rows(
        page_streams.stream_page_scoring(spark, data),
        list(compute_expected_page_scores(data)),
    )


RISING_SERIES = [3, 5, 8, 9, 11, 14, 15, 16, 20, 21]
REVERSING_SERIES = [3, 5, 8, 9, 11, 14, 15, 15, 9, 4]


@pytest.fixture(scope="module")
def worked_example(tmp_path_factory):
    lines = []
    for day_no, (rising_value, reversing_value) in enumerate(
        zip(RISING_SERIES, REVERSING_SERIES), 1
    ):
        day = 20210900 + day_no
        alerts = {
            "x": day_no,
            "twice x": 2 * day_no,
            "zero": 0,
            "huge": f"{3 * day_no - 13}e307",
        }
        filters = dict.fromkeys(["plain", "redundant", "overflowing"], rising_value)
        filters["turning"] = reversing_value
        lines += [(day, name, value, None, None) for name, value in alerts.items()]
        lines += [(day, name, None, value, None) for name, value in filters.items()]
    pairs = [("plain", "x"), ("turning", "x"), ("overflowing", "huge")]
    pairs += [("redundant", name) for name in ("x", "twice x", "zero")]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        observations=make_observation_lines("T", lines),
        watchlists=[("list", "T")],
        field_catalog=[(index, *pair) for index, pair in enumerate(pairs)],
    )


def test_standardises_values_near_float_max_without_overflow(spark, worked_example):
    cells_df = preparation.standardised_split_cells(spark, worked_example)
    huge_pdf = to_pandas(cells_df.where("input_name = 'huge'")).sort_values("day_no")
    assert huge_pdf.x_mean.tolist() == pytest.approx([3.5e307] * 10)
    assert huge_pdf.x_scaled.tolist() == pytest.approx(
        (np.arange(10) - 4.5) / np.sqrt(8.25)
    )
