"""Tests for the command-line interface."""

import pytest

from tapefit import cli
from tapefit.jobs import JOBS
from tests.support import assert_same_rows, stated


@pytest.fixture
def run(spark):
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.mark.parametrize("name", JOBS)
def test_every_job_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([name, "--help"])
    assert exc_info.value.code == 0 and "--watchlist" in capsys.readouterr().out


def test_folders_command_lists_readable_parquet_paths_for_upserted_table(
    spark, run, small_data, tmp_path, capsys
):
    run("upsert_result_files", "--data", small_data, "--out", tmp_path)
    table_path = tmp_path / "current_results"
    run("folders", table_path)
    result_df = spark.read.option("basePath", str(table_path)).parquet(
        *capsys.readouterr().out.splitlines()
    )
    expected = stated(small_data, "upsert_result_files")
    result_df = result_df.withColumn(
        "ticker_date", result_df.ticker_date.cast("string")
    )
    assert_same_rows(result_df.select(expected.column_names), expected)


@pytest.mark.parametrize(
    ("option", "message"),
    [
        (["--watchlist", "nowhere.csv"], "watchlists not found"),
        (["--threshold", "1"], "strictly between 0 and 1"),
        (["--month", "20219"], "invalid month"),
    ],
)
def test_invalid_options_exit_with_error_message(
    run, small_data, tmp_path, capsys, option, message
):
    with pytest.raises(SystemExit) as exc_info:
        run("prepare_target_matrices", "--data", small_data, "--out", tmp_path, *option)
    assert exc_info.value.code == 2 and message in capsys.readouterr().err
