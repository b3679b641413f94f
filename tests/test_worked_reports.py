"""Test reports and audits on small datasets against manually calculated expected values."""

import datetime
import math

import pytest

from tapefit.sources.inputs import Inputs
from tests.support import (
    assert_same_rows,
    get_job_with_test_dates,
    make_observation_lines,
    make_page_html,
    parse_utc,
    write_tables,
)


def september(day: int) -> datetime.date:
    return datetime.date(2021, 9, day)


def october(day: int) -> datetime.date:
    return datetime.date(2021, 10, day)


def alerts(name: str, values: dict, month: int = 202109) -> list:
    return [
        (month * 100 + day, name, value, None, None) for day, value in values.items()
    ]


def make_low_value_lines(name: str, values: dict, month: int = 202109) -> list:
    return [
        (month * 100 + day, name, None, value, None) for day, value in values.items()
    ]


def make_lines_by_ticker(**by_ticker) -> list:
    files = enumerate(by_ticker.items())
    return [
        row
        for i, (ticker, lines) in files
        for row in make_observation_lines(ticker, lines, 1000 * i)
    ]


def add_row_ids(*rows) -> list:
    return [(row_id, *row) for row_id, row in enumerate(rows, 1)]


def result(
    target,
    score,
    input_name=None,
    coefficient=None,
    ticker="A",
    month="202109",
    file="r.csv",
    day=1,
):
    return (
        ticker,
        file,
        parse_utc(f"2021-10-{day:02d}"),
        month,
        target,
        score,
        input_name,
        coefficient,
    )


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: get_job_with_test_dates(job_name)(
        spark, write_tables(tmp_path, **tables)
    )


@pytest.fixture
def one_model():
    """Return tables for a single model with inputs on days 1 to 6 and the target on days 2 to 7."""
    lines = alerts("Full", {1: 1, 2: 0, 3: None, 4: 4, 5: 5, 6: 6}) + alerts(
        "Thin", {2: 1, 3: 1}
    )
    lines += make_low_value_lines("Gap", {2: 2, 3: 2, 4: None, 5: None, 6: 6, 7: 7})
    return {
        "observations": make_lines_by_ticker(A=lines),
        "watchlists": [("list", "A")],
        "field_catalog": add_row_ids(
            *(("Gap_Max", name) for name in ("Full", "Thin", "Never"))
        ),
    }


@pytest.fixture
def three_baskets():
    """Return tables for three tickers with these retained inputs: A (P, Q), B (P, Q, R) and C (P)."""
    target_lines = [(20210901, "Gap", None, 1, 1)]
    inputs_by_ticker = {"A": "PQ", "B": "PQR", "C": "P"}
    lines = {
        t: target_lines + [(20210901, n, 1, None, None) for n in names]
        for t, names in inputs_by_ticker.items()
    }
    return {
        "observations": make_lines_by_ticker(**lines),
        "watchlists": [
            ("one", "A"),
            ("one", "B"),
            ("one", "A"),
            ("two", "B"),
            ("two", "C"),
        ],
        "field_roles": add_row_ids(
            *((name, "Input") for name in "PQR"), ("Gap", "Target")
        ),
    }


def test_column_fill_profile(run, one_model):
    assert_same_rows(
        run("column_fill_profile", **one_model).drop("ticker", "target_name"),
        [
            ("input", "Full", 6, 5, 3, "kept"),
            ("input", "Thin", 6, 2, 3, "sparse"),
            ("input", "Never", 6, 0, 3, "empty"),
            ("target", "Gap", 6, 4, 3, "kept"),
        ],
    )


def test_matrix_shape_profile_counts_nulls_but_not_observed_zeros(run, one_model):
    shapes_df = run("matrix_shape_profile", **one_model)
    assert_same_rows(shapes_df, [("A", "Gap_Max", 6, 6, 5, 3, 1, True, 1)])


def test_date_mismatch_audit_reports_unmatched_dates_when_counts_are_equal(
    run, one_model
):
    unmatched_df = run("date_mismatch_audit", **one_model).drop("ticker", "target_name")
    assert_same_rows(unmatched_df, [(september(1), "target"), (september(7), "input")])


def test_fill_threshold_sweep(run, one_model):
    # Over six days, thresholds up to 40% require at most two values, up to 80% at most four, and 90% five.
    expected = [("Gap_Max", percent, 1, 2, 1, 1) for percent in (10, 20, 30, 40)]
    expected += [("Gap_Max", percent, 1, 1, 1, 1) for percent in (50, 60, 70, 80)]
    expected += [("Gap_Max", 90, 1, 1, 0, 0)]
    assert_same_rows(run("fill_threshold_sweep", **one_model), expected)


def test_standardised_split_cells_include_imputed_zeros(run, one_model):
    x_sd, y_sd = math.sqrt(32 / 5), math.sqrt(24 / 5)
    deviations = [(-3, 0), (-3, 0), (1, -2), (2, -2), (3, 4)]
    expected = [
        (september(n + 1), "Full", n, n < 5, x / x_sd, y / y_sd, 3, x_sd, 2, y_sd)
        for n, (x, y) in enumerate(deviations, 1)
    ]
    cells_df = run("standardised_split_cells", **one_model)
    assert_same_rows(cells_df.drop("ticker", "target_name"), expected)


def test_model_status_report_returns_first_failure_reason(run):
    def make_daily_values(*days):
        return dict.fromkeys(days, 1)

    cases = {
        "NONE": ([], 0, "no_data"),
        "NO_X": (make_low_value_lines("Y", make_daily_values(1)), 0, "no_input_rows"),
        "NO_Y": (alerts("X", make_daily_values(1)), 0, "no_target_rows"),
        "BLANK": (
            alerts("X", {1: None}) + make_low_value_lines("Y", {1: None}),
            1,
            "target_dropped",
        ),
        "BLANK_X": (
            alerts("X", {1: None}) + make_low_value_lines("Y", make_daily_values(1)),
            1,
            "inputs_dropped",
        ),
        "APART": (
            alerts("X", make_daily_values(1))
            + make_low_value_lines("Y", make_daily_values(2)),
            0,
            "no_common_days",
        ),
    }
    for n_days, status in {
        3: "no_test_rows",
        4: "unscored",
        6: "unscored",
        7: "ok",
    }.items():
        daily_values = make_daily_values(*range(1, n_days + 1))
        cases[f"D{n_days}"] = (
            alerts("X", daily_values) + make_low_value_lines("Y", daily_values),
            n_days,
            status,
        )
    statuses_df = run(
        "model_status_report",
        observations=make_lines_by_ticker(
            **{ticker: case[0] for ticker, case in cases.items()}
        ),
        watchlists=[("list", ticker) for ticker in [*cases, None]],
        field_catalog=add_row_ids(("Y", "X"), ("Z", None)),
    )
    assert_same_rows(
        statuses_df, [(ticker, "Y", *case[1:]) for ticker, case in cases.items()]
    )


def test_export_name_collisions(run):
    lines = (
        alerts("X", {1: 1})
        + make_low_value_lines("Gap%", {1: 1})
        + make_low_value_lines("Gap$", {1: 1})
        + make_low_value_lines("Up", {1: 1})
    )
    collisions_df = run(
        "export_name_collisions",
        observations=make_lines_by_ticker(**{"A.B": lines, "AB": lines[:2]}),
        watchlists=[("list", "A.B"), ("list", "AB")],
        field_catalog=add_row_ids(
            *((name, "X") for name in ("Gap%", "Gap$", "Up", "Up_Max"))
        ),
    )
    suffixes = {
        "input": "InputVar",
        "target": "OutputVar",
        "predictions": "PREDICTIONS",
    }
    expected = [
        ("A.B", name, kind, f"ABGap{suffix}.csv", 2)
        for name in ("Gap%", "Gap$")
        for kind, suffix in suffixes.items()
    ]
    expected += [
        ("A.B", name, "predictions", "ABUpPREDICTIONS.csv", 2)
        for name in ("Up", "Up_Max")
    ]
    assert_same_rows(collisions_df, expected)


@pytest.mark.parametrize("chosen", [None, "one"])
def test_common_features_by_list(spark, tmp_path, three_baskets, chosen):
    inputs = Inputs(spark, write_tables(tmp_path, **three_baskets), list_name=chosen)
    expected = [
        ("one", "input", "P", 2, 2, True, None),
        ("one", "input", "Q", 2, 2, True, None),
        ("one", "input", "R", 2, 1, False, "A"),
        ("one", "target", "Gap", 2, 2, True, None),
        ("two", "input", "P", 2, 2, True, None),
        ("two", "input", "Q", 2, 1, False, "C"),
        ("two", "input", "R", 2, 1, False, "C"),
        ("two", "target", "Gap", 2, 2, True, None),
    ]
    actual_df = get_job_with_test_dates("common_features_by_list")(spark, inputs).drop(
        "file_month"
    )
    assert_same_rows(actual_df, [row for row in expected if chosen in (None, row[0])])


def test_shared_input_sets(run, three_baskets):
    expected = [("P", 1, 3, 3, False), ("Q", 1, 2, 3, False), ("P|Q", 2, 2, 3, True)]
    assert_same_rows(run("shared_input_sets", **three_baskets), expected)


def test_refetch_backlog(run):
    earlier_ts = parse_utc("2021-10-29T01:00")
    later_ts = parse_utc("2021-10-29T02:00")
    requests = [("A", october(day), earlier_ts, 200, None) for day in range(3, 30)]
    requests += [
        ("A", october(3), later_ts, 503, None),
        ("a", october(1), later_ts, 200, None),
    ]
    failures = [(later_ts, 500), (later_ts, 404), (earlier_ts, 503)]
    requests += [("A", october(2), *failure, None) for failure in failures]
    rows = add_row_ids(*requests)
    backlog_df = run(
        "refetch_backlog", scanner_pages=rows + rows[-1:], watchlists=[("list", "A")]
    )
    assert [
        tuple(row.values())
        for row in backlog_df.orderBy("page_date").toArrow().to_pylist()
    ] == [
        ("A", october(1), "never_requested", 0, None, None),
        ("A", october(2), "failed", 3, later_ts, 404),
    ]


def test_discover_page_fields(run):
    fetched_at = parse_utc("2021-10-05")
    requests = add_row_ids(
        (
            "A",
            october(1),
            fetched_at,
            200,
            make_page_html(("Peak", 1), ("New", "?"), ("Gap", "?", 2)),
        ),
        ("B", october(3), fetched_at, 200, make_page_html(("Peak", "?"), ("Peak", 2))),
        ("C", october(4), fetched_at, 500, make_page_html(("Peak", 1))),
    )
    fields_df = run(
        "discover_page_fields",
        scanner_pages=requests * 2,
        alert_names=[("Peak",)] * 2,
        field_catalog=add_row_ids(("Gap_Max", "New"), (None, "Peak")),
    )
    assert_same_rows(
        fields_df,
        [
            ("alert", "Peak", 3, 2, 2, october(1), october(3), True, False),
            ("alert", "New", 1, 0, 1, october(1), october(1), False, True),
            ("filter", "Gap", 1, 1, 1, october(1), october(1), True, True),
        ],
    )


def test_chart_gap_report(run):
    file = "A_InputToTarget_202109_regr_results.csv"
    dates_by_target = {"Zero": 20210901, "Unscored": 20210901, "Undated": 20210931}
    gaps_df = run(
        "chart_gap_report",
        watchlists=[("list", "A"), ("list", "B")],
        field_catalog=add_row_ids(
            *((name, "X") for name in [*dates_by_target, "Absent"])
        ),
        past_results=add_row_ids(
            result("Zero", 0.0, file=file), result("Unscored", None, file=file)
        ),
        past_predictions=add_row_ids(
            *(
                ("A", f"A{n}PREDICTIONS.csv", dates_by_target[n], 1, 1)
                for n in dates_by_target
            )
        ),
    )
    expected = [("B", name, "no_result_file") for name in [*dates_by_target, "Absent"]]
    expected += [
        ("A", "Absent", "no_prediction_file"),
        ("A", "Undated", "no_valid_dates"),
    ]
    assert_same_rows(gaps_df, [*expected, ("A", "Unscored", "no_score")])


def test_prediction_error_metrics(run):
    # The actuals 1, 3, 5 and 7 have variance 5, and the errors are 1, -2, 0 and 3.
    points = [
        (1, 9, 9),
        (1, 1, 0),
        (2, 3, 5),
        (3, 5, 5),
        (4, 7, 4),
        (4, math.nan, 0),
        (31, 1, 1),
    ]
    rows = [("A", "four", 20210900 + day, *values) for day, *values in points]
    rows += [("A", "one", 20210901, 2, 5)]
    assert_same_rows(
        run("prediction_error_metrics", past_predictions=add_row_ids(*rows)),
        [
            ("A", "four", 4, math.sqrt(3.5), 1.5, 0.3, 2),
            ("A", "one", 1, 3, 3, None, None),
        ],
    )


def test_top_drivers_per_ticker(run):
    rows = [
        result("Low", 0.2, name, coefficient)
        for name, coefficient in zip("abcd", [1, -9, 1, 1])
    ]
    rows += [
        result("High", 0.8, name, coefficient)
        for name, coefficient in zip("abc", [0.1, -0.2, None])
    ]
    rows += [result("Perfect", 1.0, "a", 5.0), result("Searched", 0.9)]
    top_drivers_df = run("top_drivers_per_ticker", past_results=add_row_ids(*rows))
    assert_same_rows(
        top_drivers_df.drop("ticker", "ticker_date"),
        [
            (1, "High", "b", 0.8, -0.2),
            (2, "High", "a", 0.8, 0.1),
            (3, "Low", "b", 0.2, -9),
            (4, "Low", "a", 0.2, 1),
            (5, "Low", "c", 0.2, 1),
        ],
    )


def test_target_predictability_counts_each_fit_once(run):
    scores = {"A": None, "B": 0.0, "C": 0.4, "D": 1.0}
    rows = [
        result("Gap", scores[ticker], name, 1.0, ticker)
        for ticker in scores
        for name in "ab"
    ]
    rows += [result("Gap", 0.6, "a", 1.0, month="202108")]
    assert_same_rows(
        run("target_predictability", past_results=add_row_ids(*rows)),
        [
            ("linear", "Gap", "202108", 1, 0, 0, 1, 0, 0.6),
            ("linear", "Gap", "202109", 4, 1, 1, 1, 1, 0.4),
            ("linear", "Gap", "all", 5, 1, 1, 2, 1, 0.5),
        ],
    )


def test_coefficient_stability(run):
    coefficients = {"202104": 2, "202105": None, "202106": -3, "202107": 0, "202109": 1}
    rows = [
        result("Gap", -1.0, "a", coefficient, month=month)
        for month, coefficient in coefficients.items()
    ]
    actual_df = run(
        "coefficient_stability",
        past_results=add_row_ids(*rows, result("Gap", 0.5, "b", 1)),
    )
    assert_same_rows(actual_df, [("A", "Gap", "a", 4, -3, 2, 1, 5, 1)])


def test_search_versus_linear(run):
    scores = {
        "Gain": (0.6, -0.5),
        "Tie": (0.5, 0.5),
        "Blank": (None, None),
        "Lost": (None, -2.0),
    }
    rows = [result(name, search_score) for name, (search_score, _) in scores.items()]
    rows += [
        result(name, linear_score, "a", 1.0)
        for name, (_, linear_score) in scores.items()
    ]
    rows += [result("Alone", -1.0), result("Unsearched", 0.5, "a", 1.0)]
    assert_same_rows(
        run("search_versus_linear", past_results=add_row_ids(*rows)).drop(
            "ticker", "ticker_date"
        ),
        [
            ("Gain", 0.6, -0.5, 0.61, "search"),
            ("Tie", 0.5, 0.5, 0, "linear"),
            ("Blank", None, None, None, "none"),
            ("Lost", None, -2, None, "linear"),
            ("Alone", -1, None, None, "search"),
        ],
    )


def test_alert_filter_correlations(run):
    # Both series have a mean and standard deviation of 0.5, and they match on eight of ten days.
    lines = alerts("Peak", dict.fromkeys([1, 2, 3, 4, 6], 1))
    lines += alerts("Flat", dict.fromkeys(range(1, 11), 7))
    lines += make_low_value_lines("Gap", {day: int(day <= 5) for day in range(1, 12)})
    lines += make_low_value_lines("Short", {day: day for day in range(1, 10)})
    roles = [
        ("Peak", "Input"),
        ("Flat", "Input"),
        ("Gap", "Target"),
        ("Short", "Target"),
    ]
    tables = {
        "observations": make_lines_by_ticker(A=lines),
        "field_roles": add_row_ids(*roles),
    }
    assert_same_rows(
        run("alert_filter_correlations", **tables), [("A", "Gap", "Peak", 10, 0.6)]
    )


def test_field_month_drift(run):
    lines = alerts("F", {1: 1, 2: 5, 3: None}, 202012) + make_low_value_lines(
        "F", {1: 8, 2: 8}, 202101
    )
    lines += alerts("F", {1: 1, 2: 3}, 202102) + alerts("F", {1: 4}, 202104)
    assert_same_rows(
        run("field_month_drift", observations=make_lines_by_ticker(A=lines)).drop(
            "ticker", "field_name"
        ),
        [
            ("202012", 2, 3, 2, None),
            ("202101", 2, 8, 0, 2.5),
            ("202102", 2, 2, 1, None),
            ("202104", 1, 4, 0, None),
        ],
    )
