"""Generate a small dataset covering many edge cases.

All data is synthetic, and many strings and values are intentionally malformed.
"""

import datetime
import html
import itertools
import math
import random
from pathlib import Path

from tests.support import parse_utc, write_tables

TICKERS = ["AAA", "aaa", " AAA", "B.B", "C/D", "_E", "F=1%41", "Ünï+𝔘", "", "HOT"]
SHORT_TICKERS = {"ONE": 1, "THREE": 3, "FIVE": 5, "EIGHT": 8}
ALERTS = ["Peak", "Twin peak", 'Dip, "deep"', "Flat", "Late", "Rare", "2σ & <more>"]
FILTERS = ["Gap (%)", "Gap ($)", "Exact", "Level", "Spotty", "Self"]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "N/A",
    "NaN",
    "Infinity",
    "5%",
    "5d",
    "0x1p3",
    "1e999",
    "5\n",
    "\t5",
    "٥",
]
INVALID_NUMBERS += [" 5 ", "+.5", "5.", "1E1", "-0"]

CATALOG = [
    ("Gap (%)", "Twin peak"),
    ("Gap (%)", "Peak"),
    ("Gap (%)", "Flat"),
    ("Gap (%)", "Late"),
    ("Gap (%)", "Rare"),
    ("Gap (%)", "Twin peak"),
    ("Gap (%)", None),
    ("Gap ($)", 'Dip, "deep"'),
    ("Gap ($)", "2σ & <more>"),
    ("Gap ($)", "Level"),
    ("Gap ($)_Max", "Peak"),
    ("Gap ($)_Max", "Never seen"),
    ("Exact_Max", "Peak"),
    ("Exact_Max", 'Dip, "deep"'),
    ("Level", "Peak"),
    ("Level_Max", "Flat"),
    ("Spotty", "Rare"),
    ("Spotty_Max", "Peak"),
    ("Self", "Self"),
    ("Self", "Peak"),
    ("Exact", "Level"),
    ("Gone_MAX", "Peak"),
    (None, "Peak"),
]
ROLES = [(name, "Input") for name in ALERTS] + [(name, "Target") for name in FILTERS]
ROLES += [("Peak", "Target"), ("Odd", "input"), ("Blank", None), (None, "Input")]
ROLES += [("Self", "Target")]


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(7)
    watchlists = [
        ("main", ticker)
        for ticker in [*TICKERS, *SHORT_TICKERS, "AAA", None, "NO DATA"]
    ]
    watchlists += [
        ("other", "AAA"),
        ("other", "HOT"),
        ("other", "FIVE"),
        ("nobody", None),
    ]
    return write_tables(
        folder,
        observations=_simulate_raw_load(_generate_observations(rng), rng),
        scanner_pages=_simulate_raw_load(_generate_pages(rng), rng),
        past_results=_simulate_raw_load(_generate_results(rng), rng),
        past_predictions=_simulate_raw_load(_generate_predictions(rng), rng),
        watchlists=watchlists,
        alert_names=[
            (name,) for name in [*ALERTS, "Peak", None, " Flat", "Never seen"]
        ],
        field_catalog=[(line_no, *pair) for line_no, pair in enumerate(CATALOG, 1)][
            ::-1
        ],
        field_roles=[(line_no, *line) for line_no, line in enumerate(ROLES, 1)],
    )


def _simulate_raw_load(rows, rng) -> list:
    """Assign sequence numbers, inject duplicates and shuffle the rows."""
    indexed_rows = [(seq_no, *row) for seq_no, row in enumerate(rows, -50)]
    indexed_rows += (
        rng.sample(indexed_rows, len(indexed_rows) // 10) + indexed_rows[60:61] * 200
    )
    rng.shuffle(indexed_rows)
    return indexed_rows


def _generate_day_records(rng, day_no: int, error_rate: float) -> list:
    """Generate (name, alert value, low, high) records for one day."""
    peak = rng.randint(0, 9)
    dip = rng.randint(1, 5)
    other = rng.randint(0, 3)
    gap = round(0.4 * peak + rng.gauss(0, 1), 2)
    alerts = {
        "Peak": peak,
        "Twin peak": peak,
        ALERTS[2]: dip,
        "Flat": 0.1,
        ALERTS[6]: other,
    }
    alerts["Late"] = 0.3 if day_no < 45 else other
    filters = {
        "Gap (%)": gap,
        "Gap ($)": round(dip * dip + rng.random(), 2),
        "Level": 0.7,
    }
    filters |= {"Exact": 1000 * peak - 3 * dip, "Self": other}
    if rng.random() < 0.4:
        alerts["Rare"] = rng.randint(1, 3)
    if rng.random() < 0.5:
        filters["Spotty"] = rng.randint(1, 4)
    records = [(name, value, "", "") for name, value in alerts.items()]
    records += [(name, "", low, low + other) for name, low in filters.items()]
    for name, *values in list(records):
        if rng.random() < error_rate:
            conflicting_record = (
                name,
                *(rng.choice([*INVALID_NUMBERS, 2, 7.5]) for _ in values),
            )
            records.insert(rng.randrange(len(records) + 1), conflicting_record)
    return [
        (name, *(v if v is None else str(v) for v in values))
        for name, *values in records
    ]


def _generate_observations(rng):
    start = datetime.date(2021, 7, 25)
    days_per_ticker = {**dict.fromkeys([*TICKERS, "UNLISTED"], 62), **SHORT_TICKERS}
    for ticker, n_days in days_per_ticker.items():
        error_rate = 0 if ticker == "AAA" or ticker in SHORT_TICKERS else 0.08
        for download_no in range(6 if ticker == "HOT" else 1):
            saved_at = parse_utc("2021-09-28") + datetime.timedelta(
                days=(download_no * 5 + len(ticker)) % 7
            )
            for day_no in reversed(range(n_days)):
                if rng.random() < 2 * error_rate:
                    continue
                day = start + datetime.timedelta(
                    days=day_no + (10 if n_days < 10 else 0)
                )
                month = "202108" if rng.random() < error_rate else f"{day:%Y%m}"
                for record in _generate_day_records(rng, day_no, error_rate):
                    yield ticker, month, saved_at, f"{ticker}_{day:%Y%m%d}", *record
    saved_at = parse_utc("2021-10-01")
    keys = [None, "", "B.B_", "2021091", "B.B_20210931", "B.B_20210229", "B.B_2021091T"]
    keys += [
        "B.B_2021091 ",
        "B.B_20210914\n",
        "B.B_00000101",
        "B.B_+2021091",
        "B.B_２0210914",
    ]
    for key in [*keys, "20210914", "b.b_20210914", "B.B_20200229"]:
        yield "B.B", "202109", saved_at, key, "Peak", "3", None, "oops"
    multiline_name = 'Line\nbreak\r\nand \\"quote"\r'
    for name in [None, "", " ", "peak", multiline_name, "\ufeff#x", "Notice " * 3000]:
        yield "B.B", "202109", saved_at, "B.B_20210914", name, "1", "2", "3"
    for day_no in range(12):
        for record in _generate_day_records(rng, day_no, 0):
            yield "aaa", "201912", saved_at, f"aaa_201912{day_no + 1:02d}", *record
            yield "_E", "202110", saved_at, f"_E_202110{day_no + 1:02d}", *record
    yield "C/D", "202107", parse_utc("2021-12-01"), "unreadable", "Peak", "1", "", ""
    yield "ONLY JUNK", "202109", saved_at, None, None, None, None, None
    for month in ["", "2021-9", "n/a", "0202109"]:
        yield "_E", month, saved_at, "_E_20210601", "Peak", "1", "", ""


def _generate_page_html(rng, day_no: int) -> str:
    rows = ["<tr><td>Menu</td><td/><td>Scan</td></tr>"]
    for name, count, low, high in [
        *_generate_day_records(rng, day_no, 0.1),
        ("Unlisted", "1", "", ""),
    ]:
        name = html.escape(name, quote=False)
        if count:
            rows.append(
                f'<TR class="a"><td>{count}</td><td/><TD><b>{name}</b></TD><td></td></TR>'
            )
        else:
            high = '<a href="/more">9</a>' if rng.random() < 0.1 else high or ""
            rows.append(
                f"<tr><th>{name}</th><td/><td>{low or ''}</td><td>{high}</td><td/></tr>"
            )
    rows.append("<!-- <tr><td>0</td><td/><td>Peak</td><td/></tr> -->")
    return (
        "<table>"
        + "\n".join(rows)
        + rng.choice(["</table>", "<tr><td>1</td><td/><td>Pe"])
    )


def _generate_pages(rng):
    for ticker in [*TICKERS, "FIVE", "UNLISTED"]:
        fetched_at = parse_utc("2021-11-02T09:58:00")
        for day_no in list(range(-12, 34)) * (3 if ticker == "HOT" else 1):
            day = datetime.date(2021, 10, 1) + datetime.timedelta(days=day_no)
            gap_seconds = rng.choice([0, 2, 2, 60, 60.000001, -500, 900])
            fetched_at += datetime.timedelta(seconds=gap_seconds)
            if rng.random() < 0.2:
                continue
            if rng.random() < 0.1:
                yield ticker, day, fetched_at, rng.choice(
                    [None, 404, 503]
                ), _generate_page_html(rng, 0)
                if ticker in ("B.B", "aaa"):
                    continue
            body = rng.choice(
                [None, "<p>Closed</p>"] + [_generate_page_html(rng, 50)] * 8
            )
            yield ticker, day, fetched_at, 200, body
            if rng.random() < 0.1:
                yield ticker, day, fetched_at, 200, _generate_page_html(rng, 50)


def _generate_results(rng):
    suffixes = [
        ".csv",
        ".csv",
        "_rerun.csv",
        "_search.csv",
        ".csv.bak",
        "_COMBINED.csv",
        "é.csv",
    ]
    edge_values = [None, math.nan, math.inf, 0.0, 1.0, -0.001, 0.125, 0.5, -1.25]
    for ticker, month in itertools.product(
        [*TICKERS, "UNLISTED"], ["202107", "202108", "202109"]
    ):
        for suffix in rng.sample(suffixes, 4):
            file_name = f"{ticker}_InputToTarget_{month}_regr_results{suffix}"
            saved_at = parse_utc(f"2021-10-0{rng.randint(1, 2)}")
            for target in rng.sample(FILTERS, 4):
                score = rng.choice(edge_values + [rng.random()] * 9)
                fields = [*ALERTS, "", " x\n"]
                for field in [None] if "search" in suffix else rng.choices(fields, k=4):
                    weight = rng.choice(edge_values + [rng.gauss(0, 1)] * 9)
                    row_score = rng.choice([score] * 5 + [0.75])
                    yield ticker, file_name, saved_at, month, target, row_score, field, weight


def _generate_predictions(rng):
    days = [None, 20210931, 2021011, -2021091, 120210901] + list(
        range(20210901, 20210913)
    ) * 2
    for ticker, target in itertools.product(
        TICKERS, ["Gap ", "Exact", "Level", "Stray"]
    ):
        file_prefix = "".join(char for char in ticker if char not in "./_=%+")
        for day in rng.sample(days, rng.choice([0, 1, 1, 12, 20])):
            actual = (
                0.7 if target == "Level" else rng.choice([None, math.nan, *range(9)])
            )
            predicted = actual
            if ticker >= "B":
                predicted = rng.choice([math.inf, *[rng.random()] * 9])
            yield ticker, f"{file_prefix}{target}PREDICTIONS.csv", day, actual, predicted
