"""Reference SQL for some of the corpus queries, which the tests run in DuckDB."""

from importlib import resources


def get_statement(name: str) -> str:
    """Return the reference SQL statement for the named query."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
