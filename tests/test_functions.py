"""Tests for column functions against Python's parsers. Inputs are synthetic, most deliberately malformed."""

import datetime
import itertools
import math
import random
import string

import pytest
from pyspark.sql.functions import col, lit

from tapefit.functions import names, parsing, scores, series
from tapefit.functions.literals import create_local_dataframe
from tapefit.operators.matrices import min_filled_days
from tapefit.operators.scaling import held_out


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="string"):
        df = create_local_dataframe(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()

    return evaluate


def reference_parse_number(text):
    try:
        number = float(text)
    except ValueError:
        return None
    return (
        number
        if set(text) <= set("0123456789+-.eE ") and math.isfinite(number)
        else None
    )


def reference_parse_date(text):
    digits = text[-8:]
    if len(digits) < 8 or not (digits.isascii() and digits.isdigit()):
        return None
    try:
        return datetime.date(int(digits[:4]), int(digits[4:6]), int(digits[6:]))
    except ValueError:
        return None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numbers_are_parsed_strictly(apply, settings, ansi):
    settings("spark.sql.ansi.enabled", ansi)
    texts = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product("07.e-+ d\n", repeat=n)
    ]
    texts += ["NaN", "inf", "0x1p3", "1_0", "1,5", "٥", "−4", "1e999", "1e-999"]
    texts += ["9" * 40, "9" * 400]
    assert apply(parsing.to_number, texts) == [
        reference_parse_number(text) for text in texts
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_dates_are_parsed_strictly(apply, settings, ansi):
    settings("spark.sql.ansi.enabled", ansi)
    rng = random.Random(1)
    texts = [
        "",
        "1",
        "2021091",
        "00000101",
        "00010101",
        "15821010",
        "19000229",
        "20000229",
    ]
    texts += [
        "20210229",
        "21000229",
        "99991231",
        "0010101",
        "2021e101",
        "2021.101",
        "-0010101",
    ]
    for _ in range(5000):
        chars = list(f"T_2020{rng.randrange(14):02d}{rng.randrange(33):02d}")
        for _ in range(rng.randrange(3)):
            chars[rng.randrange(10)] = rng.choice(" T-+.:/\n\x00é２")
        texts.append("".join(chars))
    dates = apply(
        lambda text: parsing.digits_to_date(parsing.parse_trailing_digits(text)), texts
    )
    assert dates == [reference_parse_date(text) for text in texts]


def test_null_empty_and_space_only_strings_are_not_flagged_as_invalid_numbers(apply):
    texts = [None, "", "  ", " 5 ", "\t", " ", "5%"]
    assert apply(parsing.is_not_a_number, texts) == [
        None,
        False,
        False,
        False,
        True,
        True,
        True,
    ]


def test_file_names_strip_all_punctuation_except_backslash(apply):
    def build_file_name(target):
        return names.model_file_name(lit("B.B"), target, names.INPUT_MATRIX_SUFFIX)

    assert apply(
        build_file_name, ["Put/Call (Ratio)_Max", f"{string.punctuation}σ×"]
    ) == [
        "BBPutCall RatioMaxInputVar.csv",
        "BB\\σ×InputVar.csv",
    ]


def test_folder_name_encoding_round_trips(apply):
    texts = [
        "BRK.B",
        "",
        "%",
        "%41",
        "..",
        "_x",
        "a/b",
        "a=b",
        "A +",
        "*?[{",
        "Ü𝔘",
        "a\nb",
    ]
    folders = apply(names.to_folder_name, texts)
    assert folders[0] == "BRK.B"
    assert set("".join(folders)) <= set(string.ascii_letters + string.digits + "%._-")
    assert not any(folder.startswith((".", "_")) for folder in folders)
    assert apply(names.from_folder_name, folders) == texts


def test_score_labels(apply):
    labels = {
        0.5: "0.5",
        -0.001: "0.0",
        -1.25: "-1.25",
        0.125: "0.12",
        0.375: "0.38",
        0.999: "1.0",
    }
    labels[-1e8] = "-100000000.0"
    assert apply(scores.score_label, list(labels), "double") == list(labels.values())


def test_min_filled_days_uses_double_arithmetic_and_is_at_least_one(apply):
    assert apply(lambda n: min_filled_days(n, 0.7), [0, 1, 10, 21, 90], "int") == [
        1,
        1,
        7,
        14,
        62,
    ]


def test_holdout_size_is_thirty_percent_of_days(apply):
    assert apply(held_out, range(3000), "int") == [3 * n // 10 for n in range(3000)]


def test_moments_of_constant_and_extreme_series(apply):
    actual = apply(
        series.moments, [[0.1] * 3, [1e200, 3e200], [1e-200, 3e-200]], "array<double>"
    )
    assert actual[0] == {"mean": 0.1, "sd": 1, "constant": True}
    assert [moments["sd"] for moments in actual[1:]] == pytest.approx(
        [1e200, 1e-200], rel=1e-9, abs=0
    )


def test_standardised_values_are_finite_for_extreme_ranges(apply):
    def standardise(values):
        return series.scaled(values, series.moments(values))

    extremes = [[-1.7e308] + [1.7e308] * 4, [0.0, 5e-324]]
    widest, narrowest = apply(standardise, extremes, "array<double>")
    assert (
        widest == pytest.approx([-2] + [0.5] * 4) and narrowest[0] < narrowest[1] <= 1
    )


def test_r_squared_edge_cases(apply):
    cases = [
        ([[1.0], [1.0]], None),
        ([[0.1] * 3, [0.1 + 1e-10] * 3], 1),
        ([[0.1] * 3, [0.1, 0.1, 0.1 + 1.5e-9]], 0),
        ([[1.0, 3.0], [2.0, 2.0]], 0),
        ([[1.0, 3.0], [3.0, 1.0]], -3),
    ]
    pairs, expected = zip(*cases)
    actual = apply(
        lambda pair: series.regression_metrics(pair[0], pair[1]),
        pairs,
        "array<array<double>>",
    )
    assert [metrics["r2"] for metrics in actual] == list(expected)
