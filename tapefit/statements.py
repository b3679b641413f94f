"""Reference SQL statements that the tests run in DuckDB and compare with job output.

The statements are stored in the `sql` folders next to the jobs. They reference input tables by
name and include other statements with `{{name}}`.
"""

import re
from importlib import resources

_PACKAGES = ("tapefit.plans", "tapefit.streaming")


def has_sql_statement(name: str) -> bool:
    """Return whether a job has a reference SQL statement."""
    return name in _files()


def load_sql_statement(name: str) -> str:
    """Load the named statement and recursively expand its includes."""
    sql = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_statement(match[1])})", sql
    )


def _files() -> dict:
    return {
        file.name.removesuffix(".sql"): file
        for package in _PACKAGES
        for file in (resources.files(package) / "sql").iterdir()
    }
