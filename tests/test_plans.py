"""Tests that physical plans have the structure needed to scale on a large cluster."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, udf

from tapefit.functions.parsing import parse_trailing_digits
from tapefit.jobs import JOBS
from tapefit.operators.histories import Slot, build_ticker_histories
from tapefit.operators.observations import as_cells
from tapefit.operators.regression import fit_least_squares
from tapefit.plans.stages import ModelPreparation
from tapefit.sources import inputs
from tests.support import (
    UNSCALABLE_PLAN_PATTERNS,
    assert_same_rows,
    get_job_with_test_dates,
    find_unscalable_steps,
    write_spreadsheet_csv,
    stated,
)


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_job_has_scalable_plan_and_handles_empty_tables(
    spark, empty_data, run_plans, name
):
    assert get_job_with_test_dates(name)(spark, empty_data).toArrow().num_rows == 0


def test_detects_unscalable_steps(spark, small_data):
    ranked_df = spark.range(9).selectExpr("rank() OVER (ORDER BY id) AS place")
    unscalable_df = ranked_df.crossJoin(spark.range(9)).select(
        udf(str, useArrow=False)("place"), "id"
    )
    observations_df = inputs.Inputs(spark, small_data).table("observations")
    plans = explain_plan(unscalable_df) + explain_plan(
        observations_df.where(parse_trailing_digits(col("ticker_date")) > 0)
    )
    assert find_unscalable_steps(plans) == list(UNSCALABLE_PLAN_PATTERNS)


def test_fitting_scans_once_and_filters_before_shuffle(spark, small_data):
    fits_df = fit_least_squares(
        ModelPreparation(spark, small_data, "202109").training_sets()
    )
    [scan] = [
        section
        for section in explain_plan(fits_df, "formatted").split("\n\n")
        if "/observations" in section
    ]
    assert "EqualTo(file_month,202109)" in scan and "In(alert_filter_name" in scan
    assert "saved_at" not in scan and "filter_value2" not in scan

    # Plans are printed in reverse execution order, with the watchlist branch at the end.
    steps = re.findall(
        r"Exchange hash|partial_max_by|LeftSemi|FileScan", explain_plan(fits_df)
    )
    expected = [
        "Exchange hash",
        "Exchange hash",
        "partial_max_by",
        "LeftSemi",
        "FileScan",
    ]
    assert steps[:3] + steps[steps.index("LeftSemi") :][:2] == expected


@pytest.mark.parametrize("n_others", [0, 1000])
def test_watchlist_of_any_size_is_pushed_down_to_scan(
    spark, awkward_data, tmp_path, n_others
):
    other_tickers = [f"FIVE{i}" for i in range(n_others)]
    watchlist = write_spreadsheet_csv(
        tmp_path / "list.csv", "Ticker", "AAA", "FIVE", "HOT", *other_tickers
    )
    profile_df = JOBS["column_fill_profile"](
        spark, inputs.Inputs(spark, awkward_data, watchlist)
    )
    pushed_filter = "And(GreaterThanOrEqual(ticker,HOT),LessThanOrEqual(ticker,HOT))"
    assert pushed_filter in explain_plan(profile_df, "formatted")
    full_profile = stated(awkward_data, "column_fill_profile").to_pandas()
    assert_same_rows(
        profile_df, full_profile[full_profile.ticker.isin(["AAA", "FIVE", "HOT"])]
    )


def test_month_filter_prunes_typed_table_partitions(spark, small_data, tmp_path):
    JOBS["load_observations"](spark, small_data, tmp_path)
    typed_inputs = inputs.Inputs(
        spark, small_data, typed_table=str(tmp_path / "typed_observations")
    )
    plan = explain_plan(
        ModelPreparation(spark, typed_inputs, "202109").rows(), "formatted"
    )
    assert re.search(r"PartitionFilters: \[[^\n]*file_month[^\n]*202109", plan)


def test_pages_are_parsed_without_python_udfs(spark, small_data):
    assert "Python" not in explain_plan(JOBS["extract_page_records"](spark, small_data))


@pytest.mark.parametrize("name", ["refetch_backlog"])
def test_request_metadata_jobs_do_not_read_page_bodies(
    spark, small_data, run_plans, name
):
    plans = [explain_plan(get_job_with_test_dates(name)(spark, small_data)), *run_plans]
    assert not any("html" in plan for plan in plans)


@pytest.mark.parametrize(
    "name",
    [
        "collect_month_observations",
        "prepare_target_matrices",
        "common_features_by_list",
        "replace_month_downloads",
        "results_leaderboard",
        "prediction_chart_series",
    ],
)
def test_watchlist_and_key_joins_work_without_auto_broadcast(
    spark, awkward_data, settings, name
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_same_rows(JOBS[name](spark, awkward_data), stated(awkward_data, name))


def test_ticker_history_deduplicates_repeated_downloads(spark):
    observations_df = spark.range(1_000_000).selectExpr(
        "id AS row_id",
        "'HOT' AS ticker",
        "date_add(DATE '2021-09-01', int(id % 2)) AS obs_date",
        "'Peak' AS field_name",
        *(
            f"double(id) AS {measure}"
            for measure in ("alert_value", "value1", "value2")
        ),
    )
    slots = [Slot("Peak"), Slot("Peak", "value1", last_wins=False)]
    [history] = build_ticker_histories(as_cells(observations_df), slots).collect()
    assert [day[:2] for day in history.grid] == [[999_998, 0], [999_999, 1]]
