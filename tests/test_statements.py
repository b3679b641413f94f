"""Tests that each job with a reference SQL statement returns the same result as that SQL."""

import pytest

from tapefit.jobs import JOBS
from tapefit.statements import has_sql_statement
from tests.support import assert_same_rows, get_job_with_test_dates, stated

pytestmark = pytest.mark.usefixtures("run_plans")


@pytest.mark.parametrize("name", [name for name in JOBS if has_sql_statement(name)])
def test_job_matches_reference_sql(spark, data, name):
    expected = stated(data, name)
    actual = get_job_with_test_dates(name)(spark, data).toArrow()
    assert expected.num_rows > 0
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(actual, expected)
