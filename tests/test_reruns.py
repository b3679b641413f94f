"""Tests for batch job reruns: after an interruption, with late data, or for another watchlist."""

import datetime

import pyarrow.parquet as pq
import pytest

from tapefit.plans import dated_runs, loading, model_upkeep, preparation, reporting
from tapefit.plans.role_features import prepare_role_matrices
from tapefit.plans.whole_runs import collect_and_fit_history
from tapefit.sources.inputs import Inputs
from tapefit.sources.stored_table import BUCKETS_SETTING, StoredTable
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    read_csv_rows,
    make_observation_lines,
    make_page_html,
    sql,
    stated,
    stopping_at,
    read_stored_table,
    to_pandas,
    parse_utc,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("run_plans")

CATALOG = [(1, "Gap", "Peak"), (2, "Gap", "Dip"), (3, "Level", "Peak")]


def version(spark, folder) -> int:
    return StoredTable(spark, folder).manifest().version


def make_daily_lines(start_day: int, n_days: int, *fields: str) -> list:
    """Build one observation line per day and field, with an alert value and a low value."""
    return [
        (day, field, day * len(field) % 7, day * day % 11, None)
        for day in range(start_day, start_day + n_days)
        for field in fields
    ]


def write_model_data(folder, lines) -> str:
    watchlists = [("list", ticker) for ticker in "ABC"]
    return write_tables(
        folder, observations=lines, watchlists=watchlists, field_catalog=CATALOG
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (loading.load_observations, "observations"),
        (loading.observation_quarantine, "observations"),
        (loading.replace_month_downloads, "observations"),
        (reporting.upsert_result_files, "past_results"),
    ],
)
def test_overlapping_out_of_order_loads_match_full_load(
    spark, awkward_data, tmp_path, settings, job, table
):
    settings(BUCKETS_SETTING, "3")
    for batch_id, predicate in enumerate(
        ["hash(row_id) % 3 > 0", "hash(row_id) % 3 < 2"]
    ):
        rows = sql(awkward_data, f"FROM {table} WHERE {predicate}").to_pylist()
        batch_dir = write_tables(
            tmp_path / str(batch_id), **{table: [row.values() for row in rows]}
        )
        result_df = job(spark, batch_dir, tmp_path / "out")
    assert_same_rows(result_df, stated(awkward_data, job.__name__))


def test_interrupted_merge_changes_nothing_and_retries_are_idempotent(
    spark, awkward_data, tmp_path
):
    with stopping_at("merged_observations", version=2):
        loading.merge_page_observations(spark, awkward_data, tmp_path)
    unchanged_df = read_stored_table(spark, tmp_path / "merged_observations")
    assert_same_rows(unchanged_df, stated(awkward_data, "replace_month_downloads"))
    for _ in range(2):
        merged_df = loading.merge_page_observations(spark, awkward_data, tmp_path)
        assert_same_rows(merged_df, stated(awkward_data, "merge_page_observations"))


def test_interrupted_monthly_run_resumes_and_skips_completed_stages(
    spark, awkward_data, tmp_path
):
    with stopping_at("matrices", version=1):
        dated_runs.pages_to_leaderboard(spark, awkward_data, tmp_path)
    with stopping_at("leaderboard", version=1):
        dated_runs.pages_to_leaderboard(spark, awkward_data, tmp_path)
    resumed_df = dated_runs.pages_to_leaderboard(spark, awkward_data, tmp_path)
    assert_same_rows(resumed_df, dated_runs.pages_to_leaderboard(spark, awkward_data))

    month_dir = tmp_path / "months/202110"
    attempts = {
        stage.name: len(list(stage.glob("v*"))) for stage in month_dir.iterdir()
    }
    single_attempts = dict.fromkeys(
        ["observations", "results", "predictions", "skipped"], 1
    )
    assert attempts == {**single_attempts, "matrices": 2, "leaderboard": 2}
    skip_reasons = {
        row[:2]: row.reason
        for row in read_stored_table(spark, month_dir / "skipped").collect()
    }
    assert skip_reasons["B.B", "Gap (%)"] == "failed_request"
    assert skip_reasons["AAA", "Self"] == "no_target_rows"
    assert ("AAA", "Gap (%)") not in skip_reasons

    part_files = sorted(tmp_path.glob("tickers/202110_*_Combined.csv/part-*"))
    sort_keys = [
        (float(row[3]), float(row[6]))
        for file in part_files
        for row in read_csv_rows(file)[1:]
    ]
    assert sort_keys == sorted(
        resumed_df.select("r2_value", "coeff_abs").collect(), reverse=True
    )


def test_history_fit_includes_new_pages_and_defers_months_with_failed_requests(
    spark, tmp_path
):
    def make_request(fetch_id, day, status=200):
        body = make_page_html(("Peak", day % 3), ("Gap", day, 0))
        return (
            fetch_id,
            "A",
            datetime.date(2021, 10, day),
            parse_utc("2021-10-20"),
            status,
            body,
        )

    def run_history_fit(requests, last_day):
        pq.write_table(
            make_arrow_table("scanner_pages", requests), f"{data}/scanner_pages.parquet"
        )
        run_day = datetime.date(2021, 10, last_day)
        [fit] = collect_and_fit_history(
            spark, data, tmp_path, run_day=run_day
        ).collect()
        return fit.n_train + fit.n_test, fit.n_collected, fit.last_date.day

    lines = make_daily_lines(20210901, 10, "Peak", "Gap") + make_daily_lines(
        20211011, 5, "Peak", "Gap"
    )
    data = write_model_data(tmp_path / "data", make_observation_lines("A", lines))
    pq.write_table(
        make_arrow_table("alert_names", [("Peak",)]), f"{data}/alert_names.parquet"
    )
    requests = [make_request(day, day) for day in range(1, 5)]
    assert run_history_fit(requests, last_day=2) == (12, 2, 2)
    assert run_history_fit(requests, last_day=9) == (14, 4, 4)
    assert run_history_fit(
        [*requests, make_request(5, 5), make_request(6, 6, 503)], last_day=9
    ) == (14, 4, 4)
    failed_days_df = read_stored_table(spark, tmp_path / "reports/failed_days")
    assert_same_rows(failed_days_df, [("A", "202110", datetime.date(2021, 10, 6))])


def test_chart_series_are_globally_sorted_across_part_files(
    spark, sample_data, tmp_path, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    reporting.prediction_chart_series(spark, sample_data, tmp_path)
    part_files = sorted(tmp_path.glob("chart_series/part-*"))
    series = pq.read_table(
        part_files, columns=["ticker", "target_no", "obs_date", "row_id"]
    )
    assert len(part_files) > 1
    assert series == series.sort_by(
        [(name, "ascending") for name in series.column_names]
    )


def test_refitting_inserts_updates_and_deletes_only_for_changed_tickers(
    spark, tmp_path
):
    old_lines = make_observation_lines(
        "A", make_daily_lines(20210901, 8, "Peak", "Gap", "Level")
    )
    unchanged_lines = make_observation_lines(
        "B", make_daily_lines(20210901, 10, "Peak", "Gap"), first_id=100
    )
    new_lines = make_observation_lines(
        "A", make_daily_lines(20211001, 20, "Dip", "Gap"), 200, saved_at="2021-10-01"
    )
    new_lines += make_observation_lines(
        "C", make_daily_lines(20211001, 10, "Peak", "Gap"), 300, saved_at="2021-10-20"
    )
    with stopping_at("refitted_results", version=2):
        data = write_model_data(
            tmp_path / "first", old_lines + unchanged_lines + new_lines
        )
        dated_runs.refit_changed_tickers(spark, data, tmp_path)
    initial_results = read_stored_table(spark, tmp_path / "refitted_results").collect()
    assert sorted(row[:3] for row in initial_results) == [
        ("A", "Gap", "Peak"),
        ("A", "Level", "Peak"),
        ("B", "Gap", "Peak"),
    ]

    # B's rows are omitted, so its model is retained only if B is not refitted.
    data = write_model_data(tmp_path / "second", old_lines + new_lines)
    for _ in range(2):
        final_results = dated_runs.refit_changed_tickers(
            spark, data, tmp_path
        ).collect()
        assert sorted(row[:5] for row in final_results) == [
            ("A", "Gap", "Dip", True, 20),
            ("A", "Level", "Peak", True, 6),
            ("B", "Gap", "Peak", False, 7),
            ("C", "Gap", "Peak", True, 7),
        ]


def test_backfill_skips_unchanged_months_and_refits_updated_or_requested_months(
    spark, tmp_path
):
    table = StoredTable(spark, tmp_path / "out/monthly_results")

    def run_backfill(run_name, n_july_days, n_august_days, **options):
        lines = make_observation_lines(
            "A", make_daily_lines(20210701, n_july_days, "Peak", "Gap")
        )
        lines += make_observation_lines(
            "A", make_daily_lines(20210801, n_august_days, "Peak", "Gap"), first_id=100
        )
        data = write_model_data(tmp_path / run_name, lines)
        results_df = model_upkeep.monthly_model_backfill(
            spark, data, tmp_path / "out", **options
        )
        return {
            row.file_month: row.n_train + row.n_test for row in results_df.collect()
        }

    with stopping_at("monthly_results", version=2):
        run_backfill("stopped", 10, 10, months_per_step=1)
    [july_folder] = table.folders()
    assert run_backfill("restarted", 10, 10) == {"202107": 10, "202108": 10}
    assert run_backfill("nothing to do", 10, 10) and table.manifest().version == 2
    assert run_backfill("august grew", 10, 20) == {"202107": 10, "202108": 20}
    assert july_folder in table.folders()
    assert run_backfill("july again", 16, 12, month="202107") == {
        "202107": 16,
        "202108": 20,
    }
    assert run_backfill("august too short", 10, 3, month="202108") == {"202107": 16}


@pytest.mark.parametrize("threshold", [0, 1, -0.5, float("nan")])
@pytest.mark.parametrize(
    "job", [preparation.prepare_target_matrices, prepare_role_matrices]
)
def test_rejects_threshold_outside_open_unit_interval(
    spark, small_data, tmp_path, job, threshold
):
    with pytest.raises(ValueError, match="strictly between 0 and 1"):
        job(spark, small_data, tmp_path / "out", threshold=threshold)
    assert not (tmp_path / "out").exists()
