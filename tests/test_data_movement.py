"""Tests that large tables need few shuffles, have bounded task sizes and stay distributed."""

import datetime
import re

import pytest

from tapefit import session
from tapefit.jobs import JOBS
from tapefit.operators.observations import DOWNLOAD_KEY, newest_downloads, parse_lines
from tapefit.sources import stored_table
from tapefit.sources.inputs import Inputs
from tapefit.sources.matrix_files import read_matrix_files
from tapefit.streaming.runner import LandingZone
from tests.support import assert_same_rows, write_spreadsheet_csv, stated


def get_shuffle_keys(plan: str) -> list[list[str]]:
    """Return the partitioning columns of each shuffle in a plan, in reverse execution order."""
    exchanges = re.findall(r"Exchange (?:hash|range)partitioning\(([^\n]*)", plan)
    return [re.findall(r"(\w+)#", keys) for keys in exchanges]


def aggregates_before_shuffle(plan: str, key: str) -> bool:
    """Return whether the plan runs a hash aggregate on `key` before the first shuffle."""
    pattern = rf"HashAggregate\(keys=\[[^\]]*{key}#(?:(?!Exchange hash).)*?FileScan"
    return bool(re.search(pattern, plan, re.DOTALL))


def test_monthly_cells_are_shuffled_once_per_batch(
    spark, awkward_data, tmp_path, run_plans
):
    JOBS["stream_model_refresh"](
        spark, awkward_data, landing=LandingZone(str(tmp_path))
    )
    [plan] = [plan for plan in run_plans if "min_by(" in plan]
    assert get_shuffle_keys(plan) == [["file_month", "obs_date", "slice_no"]]


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_upsert_merges_affected_groups_and_copies_the_rest(
    spark, tmp_path, monkeypatch, settings, run_plans, max_broadcast
):
    monkeypatch.setattr(stored_table, "SLICE_BYTES", 500)
    monkeypatch.setattr(stored_table, "GROUPS_PER_SLICE", 2)
    monkeypatch.setattr(stored_table, "MAX_BROADCAST_GROUPS", max_broadcast)
    settings(stored_table.BUCKETS_SETTING, "2")
    table = stored_table.StoredTable(
        spark, tmp_path, partition_by=["day"], by_ticker=True
    )

    def sum_counts(df, keys):
        return (
            df.groupBy("ticker", "day", *keys).sum("n").withColumnRenamed("sum(n)", "n")
        )

    for start_id in (0, 6):
        columns = (
            "string(id) AS ticker",
            "date_from_unix_date(int(id % 2)) AS day",
            "1L AS n",
        )
        updates_df = spark.range(start_id, start_id + 9).selectExpr(*columns)
        table.upsert(updates_df, updates_df.drop("n"), sum_counts)
    expected = [
        (str(n), datetime.date(1970, 1, 1 + n % 2), 1 + (6 <= n < 9)) for n in range(15)
    ]
    assert_same_rows(table.read(), expected)
    assert ("LeftAnti, BuildRight" in run_plans[-2]) == bool(max_broadcast)


def test_partition_count_scales_with_input_to_bound_task_size(
    spark, awkward_data, monkeypatch, settings
):
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    scan_size_key, shuffle_size_key = session.LINE_TASK_SIZES
    settings(initial_partitions_key, "8")
    settings(shuffle_size_key, "48m")
    settings(scan_size_key, "1g")
    spark.conf.unset(scan_size_key)
    monkeypatch.setattr(session, "LINE_BYTES_PER_PARTITION", 1)
    monkeypatch.setattr(session, "MAX_SHUFFLE_PARTITIONS", 11)
    metrics_df = JOBS["stream_fill_monitor"](spark, awkward_data)
    assert_same_rows(metrics_df, stated(awkward_data, "stream_fill_monitor"))
    session.limit_task_sizes(spark, 0)
    assert [
        spark.conf.get(key)
        for key in (scan_size_key, shuffle_size_key, initial_partitions_key)
    ] == ["16m", "48m", "11"]


def test_daily_cells_are_shuffled_once_per_batch(spark, empty_data, run_plans):
    JOBS["stream_daily_cells"](spark, empty_data)
    [plan] = [plan for plan in run_plans if "min_by(" in plan]
    assert get_shuffle_keys(plan) == [["obs_date", "slice_no"]]


def test_newest_downloads_shuffles_observations_once(
    spark, awkward_data, settings, run_plans
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    newest_downloads(
        parse_lines(Inputs(spark, awkward_data).table("observations"))
    ).toArrow()
    observation_keys, latest_download_keys = get_shuffle_keys(run_plans[-1])
    assert observation_keys == latest_download_keys == DOWNLOAD_KEY


def test_daily_field_cells_handles_duplicates_in_one_shuffle(
    spark, awkward_data, run_plans
):
    cells_df = JOBS["daily_field_cells"](spark, awkward_data)
    assert_same_rows(cells_df, stated(awkward_data, "daily_field_cells"))
    assert get_shuffle_keys(run_plans[-1]) == [["ticker", "obs_date", "field_name"]]


def test_matrix_files_are_listed_and_read_on_executors(spark, tmp_path, run_plans):
    for folder, ticker in [("A", "A"), ("older runs/B", "B"), (".hidden/C", "C")]:
        for side, header in [("Input", "Peak"), ("Output", "Gap")]:
            path = tmp_path / folder / f"{ticker}Gap{side}Var.csv"
            write_spreadsheet_csv(path, f"DATE_VALUE,{header}", "20210901,2")
    columns = (
        "explode(array('A', 'B', 'C')) AS ticker",
        "'Gap' target_name",
        "'Gap' target_field",
    )
    matrices_df = read_matrix_files(spark.range(1).selectExpr(*columns), str(tmp_path))
    outcomes_df = matrices_df.selectExpr(
        "ticker", "coalesce(obstacle, string(x)) AS outcome"
    )
    assert_same_rows(
        outcomes_df, [("A", "[[2.0]]"), ("B", "[[2.0]]"), ("C", "no_input_file")]
    )
    assert matrices_df.inputFiles() == [] and "Broadcast" not in run_plans[-1]


def test_quantiles_avoid_hash_aggregate_on_row_id_before_shuffle(
    spark, awkward_data, run_plans
):
    assert JOBS["approx_field_quantiles"](spark, awkward_data).toArrow().num_rows
    assert not aggregates_before_shuffle(run_plans[-1], "row_id")
