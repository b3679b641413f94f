"""Test helpers for building input tables, running SQL over them and comparing results."""

import contextlib
import csv
import datetime
import functools
import re
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tapefit.jobs import JOBS
from tapefit.plans import dated_runs
from tapefit.sources.filesystem import SharedPath
from tapefit.sources.inputs import SCHEMAS
from tapefit.sources.outputs import read_output
from tapefit.statements import load_sql_statement

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
UNSCALABLE_PLAN_PATTERNS = {
    "pairs every row with every other": r"CartesianProduct|BroadcastNestedLoopJoin",
    "sorts or windows in one task": r"Sort \[[^\n]*\n[^\n]*Exchange SinglePartition",
    "calls Python row by row": r"BatchEvalPython",
    "parses days inside a filter": r"Filter [^\n]*cast\(ticker_date#\d+ as binary",
}


def find_unscalable_steps(plan: str) -> list[str]:
    """Return a description of each unscalable pattern found in a physical plan."""
    return [
        description
        for description, pattern in UNSCALABLE_PLAN_PATTERNS.items()
        if re.search(pattern, plan)
    ]


def get_job_with_test_dates(name: str):
    """Return the named job, pinned to the test data's dates if it defaults to the current date."""
    return getattr(dated_runs, name, JOBS[name])


def parse_utc(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def make_arrow_table(name: str, rows) -> pa.Table:
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **tables) -> str:
    """Write the input tables as Parquet from lists of row tuples. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_observation_lines(
    ticker: str, lines, first_id: int = 1, saved_at: str = "2021-09-30"
) -> list:
    """Build raw observations with sequential IDs from (yyyyMMdd, name, alert value, low, high)."""
    return [
        (row_id, ticker, str(day)[:6], parse_utc(saved_at), f"{ticker}_{day}", name)
        + tuple("" if value is None else str(value) for value in values)
        for row_id, (day, name, *values) in enumerate(lines, first_id)
    ]


def sql(folder: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(connection.sql(query))


@functools.cache
def stated(folder: str, name: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB and cache the result."""
    return sql(folder, load_sql_statement(name))


def to_pandas(data: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    data = data.toArrow() if isinstance(data, DataFrame) else data
    if isinstance(data, pd.DataFrame):
        return data
    pdf = data.to_pandas()
    for field in data.schema:
        if pa.types.is_list(field.type):
            pdf[field.name] = pdf[field.name].map(tuple)
    return pdf


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that columns and rows match, ignoring row order, with floats within `tolerance`."""
    actual = to_pandas(actual)
    if isinstance(expected, list):
        expected = pd.DataFrame(expected, columns=actual.columns)
    expected = to_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    float_columns = [name for name in actual.columns if actual[name].dtype.kind == "f"]
    sort_columns = [
        name for name in actual.columns if name not in float_columns
    ] + float_columns
    actual, expected = (
        pdf.astype(dict.fromkeys(float_columns, float)).sort_values(
            sort_columns, ignore_index=True
        )
        for pdf in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=tolerance, atol=tolerance
    )


def read_stored_table(spark, folder) -> DataFrame:
    """Read the current snapshot of an output table."""
    return read_output(spark, folder)


def read_csv_rows(path: Path) -> list[list[str]]:
    with path.open(encoding="utf-8-sig", newline="") as file:
        return list(csv.reader(file))


def write_spreadsheet_csv(path: Path, *lines: str) -> str:
    """Write a spreadsheet-style CSV file: UTF-8 BOM, CRLF line endings, no trailing newline."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    return str(path)


def make_page_html(*records) -> str:
    """Build page HTML with an alert row per (name, value) and a filter row per (name, low, high)."""
    alert_template = "<tr><td>{1}</td><td/><td>{0}</td><td/></tr>"
    filter_template = "<tr><td>{0}</td><td/><td>{1}</td><td>{2}</td><td/></tr>"
    return "".join(
        (alert_template if len(cells) == 2 else filter_template).format(*cells)
        for cells in records
    )


class SimulatedJobKill(Exception):
    """Raised to simulate a job being killed."""


@contextlib.contextmanager
def stopping_at(table: str, version: int, *, published: bool = False):
    """Inject and expect a failure just before a table version is published (after, if `published`)."""
    original_create_text = SharedPath.create_text

    def create_text_or_fail(path: SharedPath, text: str) -> None:
        is_target_manifest = str(path).endswith(
            f"/{table}/_manifests/{version:08d}.json"
        )
        if published or not is_target_manifest:
            original_create_text(path, text)
        if is_target_manifest:
            raise SimulatedJobKill("stopped on purpose")

    with mock.patch.object(SharedPath, "create_text", create_text_or_fail):
        with pytest.raises(
            (SimulatedJobKill, StreamingQueryException), match="stopped on purpose"
        ):
            yield
