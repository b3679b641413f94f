"""Manually maintained data dictionaries: the alert allow-list, field catalog and field roles.

They define the matrix columns, so like pivot values they are needed on the driver at planning time.
They don't grow with the data, and their row count is checked on read.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, lit

from tapefit.functions.names import HIGH_SUFFIX

MAX_LINES_SETTING = "spark.sql.pivotMaxValues"
INPUT_ROLE = "Input"
TARGET_ROLE = "Target"


@dataclass(frozen=True)
class Target:
    """A scanner filter to predict, its inputs in catalog order, and which of its two values to use."""

    name: str
    inputs: tuple[str, ...]
    measure: str = "value1"

    @property
    def field(self) -> str:
        """The target's field name in the observations."""
        return self.name.removesuffix(HIGH_SUFFIX)


@dataclass(frozen=True)
class FieldRoles:
    """Input and target field names, in the order the role dictionary lists them."""

    inputs: list[str]
    targets: list[str]

    @property
    def target_columns(self) -> dict[str, tuple[str, str]]:
        """Map column names to (field, measure): F is target F's low value, F_Max its high value.

        On a name collision, a target that is itself named F_Max keeps that column for its low value.
        """
        columns = {}
        for name in self.targets:
            columns[name] = (name, "value1")
            columns.setdefault(name + HIGH_SUFFIX, (name, "value2"))
        return columns


def parse_allowed_alerts(alerts_df: DataFrame) -> list[str]:
    """Return the sorted, distinct alert names in an allow-list."""
    return sorted({row.alert for row in _collect_lines(alerts_df)} - {None})


def parse_catalog_targets(catalog_df: DataFrame) -> list[Target]:
    """Return the catalog's targets in order of first occurrence, ignoring rows with nulls."""
    inputs_by_target: dict[str, list[str]] = {}
    for row in sorted(_collect_lines(catalog_df.dropna()), key=lambda row: row.line_no):
        inputs_by_target.setdefault(row.target_name, []).append(row.input_name)
    return [
        Target(name, tuple(dict.fromkeys(inputs)))
        for name, inputs in inputs_by_target.items()
    ]


def get_catalog_fields(targets: Sequence[Target]) -> list[str]:
    """Return every observation field that the targets use as an input or a target."""
    return sorted(
        {name for target in targets for name in (target.field, *target.inputs)}
    )


def find_ignored_catalog_lines(catalog_df: DataFrame) -> DataFrame:
    """Return the catalog rows with a null target or input."""
    return catalog_df.filter("target_name IS NULL OR input_name IS NULL")


def field_roles(roles_df: DataFrame) -> FieldRoles:
    """Parse the role dictionary. A field listed with both roles is treated as an input."""
    rows = sorted(_collect_lines(roles_df.dropna()), key=lambda row: row.line_no)
    inputs, targets = (
        dict.fromkeys(row.alert_filter_name for row in rows if row.input_target == role)
        for role in (INPUT_ROLE, TARGET_ROLE)
    )
    return FieldRoles(list(inputs), [name for name in targets if name not in inputs])


def find_invalid_role_lines(roles_df: DataFrame) -> DataFrame:
    """Return the rows with a null field name or a missing or unknown role."""
    is_valid_role = coalesce(
        col("input_target").isin(INPUT_ROLE, TARGET_ROLE), lit(False)
    )
    return roles_df.filter(col("alert_filter_name").isNull() | ~is_valid_role)


def _collect_lines(df: DataFrame) -> list[Row]:
    limit = int(df.sparkSession.conf.get(MAX_LINES_SETTING))
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"a dictionary of over {limit} lines needs a higher {MAX_LINES_SETTING}"
        )
    return rows
