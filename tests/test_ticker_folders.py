"""Tests for exporting per-ticker files and importing them from a directory tree."""

import json
from xml.etree import ElementTree

import pytest

from tapefit.plans import preparation, reporting, role_features
from tapefit.plans.whole_runs import observations_to_charts
from tapefit.sources.inputs import Inputs
from tests import brute_force as plain
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    make_observation_lines,
    sql,
    stated,
    read_stored_table,
    to_pandas,
    parse_utc,
    write_tables,
)

OBSERVATION_HEADER = (
    '"Ticker_Date","Alert_Filter_Name","Alert_Value","Filter_Value1","Filter_Value2"'
)
SVG = "{http://www.w3.org/2000/svg}"


@pytest.fixture(scope="module")
def tiny_data(tmp_path_factory):
    lines = []
    for i in reversed(range(1, 11)):
        day = 20210900 + i
        lines += [(day, "Peak", i, None, None), (day, 'Dip, "deep"', i % 3, None, None)]
        lines += [(day, "Gap (%)", None, i**2, 0.5), (day, "Gap ($)", None, -i, 0.25)]
        lines += [(day, "Put/Call", None, 2 * i + i % 2, None)]
    catalog_pairs = [("Put/Call_Max", "Peak"), ("Put/Call_Max", 'Dip, "deep"')]
    catalog_pairs += [("Gap (%)", "Peak"), ("Gap ($)", "Peak")]
    return write_tables(
        tmp_path_factory.mktemp("tiny"),
        observations=make_observation_lines("B.B", lines),
        watchlists=[("list", "B.B")],
        field_catalog=[(i, *pair) for i, pair in enumerate(catalog_pairs)],
        field_roles=[
            (1, "Peak", "Input"),
            (2, "Gap (%)", "Target"),
            (3, "Gap ($)", "Target"),
        ]
        + [(4, "Put/Call", "target")],
    )


def test_matrix_files_preserve_catalog_order_and_have_unique_names(
    spark, tiny_data, tmp_path
):
    preparation.prepare_month_matrices(spark, tiny_data, tmp_path)
    ticker_dir = tmp_path / "tickers/B.B"
    assert read_csv_rows(ticker_dir / "BBPutCallMaxInputVar.csv")[:3] == [
        ["DATE_VALUE", "Peak", 'Dip, "deep"'],
        ["20210901", "1.0", "1.0"],
        ["20210902", "2.0", "2.0"],
    ]
    assert sorted(
        read_csv_rows(file)[:2] for file in ticker_dir.glob("*OutputVar.csv")
    ) == [
        [["DATE_VALUE", "Gap ($)"], ["20210901", "-1.0"]],
        [["DATE_VALUE", "Gap (%)"], ["20210901", "1.0"]],
        [["DATE_VALUE", "Put/Call"], ["20210901", "3.0"]],
    ]


def test_exports_role_matrices_and_reports_invalid_roles(spark, tiny_data, tmp_path):
    role_features.prepare_role_matrices(
        spark, tiny_data, tmp_path, month="202109", export_csv=True
    )
    assert read_csv_rows(tmp_path / "tickers/B.B/B.B_Input_Var.csv")[-1] == [
        "20210910",
        "10.0",
    ]
    # "Gap (%)" is each day's first target, so it takes its high value and has no _Max column.
    assert read_csv_rows(tmp_path / "tickers/B.B/B.B_Output_Var.csv")[:2] == [
        ["DATE_VALUE", "Gap (%)", "Gap ($)", "Gap ($)_Max"],
        ["20210901", "0.5", "-1.0", "0.25"],
    ]
    invalid_df = read_stored_table(spark, tmp_path / "reports/invalid_role_lines")
    assert_same_rows(invalid_df, [(4, "Put/Call", "target")])


def test_common_features_are_written_as_json_even_when_empty(
    spark, tiny_data, tmp_path
):
    def export_and_read(month):
        role_features.common_features(spark, tiny_data, tmp_path, month=month)
        files = [
            tmp_path / f"common_{role}_features.txt" for role in ("input", "target")
        ]
        return [json.loads(file.read_text()) for file in files]

    assert export_and_read("202109") == [
        ["Peak"],
        ["Gap ($)", "Gap ($)_Max", "Gap (%)"],
    ]
    assert export_and_read("202001") == [[], []]


def test_leaderboard_is_written_as_ranked_part_files_and_overwritten_on_rerun(
    spark, small_data, empty_data, tmp_path, settings
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    leaderboard_dir = (
        tmp_path / "tickers/202108_InputToTarget_RegressionResults_Combined.csv"
    )

    def export_and_read(data):
        n_rows = reporting.results_leaderboard(spark, data, tmp_path).count()
        assert spark.read.csv(str(leaderboard_dir), header=True).count() == n_rows
        part_files = sorted(leaderboard_dir.glob("part-*"))
        assert (
            len(part_files) > 1 and read_csv_rows(part_files[0])[0][-1] == "Coeff_Abs"
        )
        return [
            (row[0], float(row[3]), row[4] or None)
            for f in part_files
            for row in read_csv_rows(f)[1:]
        ]

    expected = (
        stated(small_data, "results_leaderboard").sort_by("board_rank").to_pandas()
    )
    assert export_and_read(small_data) == list(
        zip(expected.ticker, expected.r2_value, expected.coefficient_field)
    )
    [summary_file] = (tmp_path / "reports/results_leaderboard").glob("*.json")
    counts = json.loads(summary_file.read_text())
    assert counts["rows_before"] > counts["rows_after"] == len(expected)
    missing_tickers_query = """SELECT ticker FROM watchlists WHERE ticker IS NOT NULL
        EXCEPT SELECT ticker FROM past_results WHERE ticker_date = '202108'"""
    missing_tickers_df = read_stored_table(
        spark, tmp_path / "reports/tickers_without_results"
    )
    assert_same_rows(missing_tickers_df, sql(small_data, missing_tickers_query))
    assert export_and_read(empty_data) == []


def test_derived_catalog_round_trips_through_csv(spark, small_data, tmp_path):
    catalog_df = reporting.derive_field_catalog(spark, small_data, tmp_path)
    inputs = Inputs(
        spark, small_data, catalog_csv=str(tmp_path / "derived_field_catalog.csv")
    )
    loaded_pairs = [
        (target.name, name) for target in inputs.targets() for name in target.inputs
    ]
    assert loaded_pairs == [
        row[:2] for row in catalog_df.orderBy("target_field", "input_pos").collect()
    ]


def test_charts_are_drawn_to_scale_in_catalog_order(spark, tmp_path):
    result_file = "T_InputToTarget_202109_regr_results.csv"
    saved_at = parse_utc("2021-10-01")
    data = write_tables(
        tmp_path / "data",
        watchlists=[("list", "T")],
        field_catalog=[(1, "Z & <z>_Max", "Peak"), (2, "A", "Peak")],
        past_results=[
            (1, "T", result_file, saved_at, "202109", "Z & <z>", 0.5, "Peak", 1)
        ],
        past_predictions=[
            (1, "T", "TZ  zPREDICTIONS.csv", 20210905, 10, 5),
            (2, "T", "TZ  zPREDICTIONS.csv", 20210902, 5, None),
            (3, "T", "TZ  zPREDICTIONS.csv", 20210901, 0, 5),
            (4, "T", "TAPREDICTIONS.csv", 20210901, None, None),
        ],
    )
    reporting.draw_prediction_charts(spark, data, tmp_path)
    svg_tree = ElementTree.parse(tmp_path / "tickers/T/T_plot_predictions.svg")
    panels = svg_tree.findall(f"{SVG}g[@class='panel']")
    titles = [panel.findtext(f"{SVG}text") for panel in panels]
    assert titles == ["Z & <z>_Max, R2=0.5", "A, R2=0.0"]
    assert [line.get("points") for line in panels[0].iter(f"{SVG}polyline")] == [
        "0.0,130.0 105.0,65.0 420.0,0.0",
        "0.0,65.0 420.0,65.0",
    ]


def test_observations_to_charts_writes_all_output_files(spark, data, tmp_path):
    expected, n_leaderboard_rows = [], 0
    for matrix, (weights, intercept), r2 in plain.fit_linear_models(
        plain.load_month_matrices(data)
    ):
        ticker, month, target = matrix.key
        if month == "202109":
            predicted = plain.unscale(
                matrix.standardised().x @ weights + intercept, matrix.y
            )
            test_days = list(zip(matrix.dates, matrix.y, predicted))[matrix.n_train :]
            expected += [
                (ticker, target, *day, plain.root(r2) or 0) for day in test_days
            ]
            n_leaderboard_rows += len(weights) * (0 < (r2 or 0) < 1 - 1e-9)
    series_df = observations_to_charts(spark, data, tmp_path)
    columns = ["ticker", "target_name", "obs_date", "actual", "predicted", "r2_value"]
    assert_same_rows(series_df.select(*columns), expected)

    def count_files(pattern):
        return len(list(tmp_path.glob(f"tickers/*/{pattern}")))

    assert (
        count_files("*.svg")
        == count_files("*_regr_results.csv")
        == len({row[0] for row in expected})
    )
    assert count_files("*PREDICTIONS.csv") == len({row[:2] for row in expected})
    part_files = tmp_path.glob("tickers/*_Combined.csv/part-*")
    assert (
        sum(len(read_csv_rows(file)) - 1 for file in part_files) == n_leaderboard_rows
    )
