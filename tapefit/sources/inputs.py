"""Input tables for all jobs, read with explicit schemas."""

import functools
import hashlib
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, monotonically_increasing_id, xxhash64

from tapefit.session import apply_defaults, limit_task_sizes
from tapefit.sources.csv_dialect import READ_OPTIONS
from tapefit.sources.dictionaries import (
    FieldRoles,
    Target,
    parse_allowed_alerts,
    parse_catalog_targets,
    field_roles,
)
from tapefit.sources.filesystem import SharedPath, list_leaf_files
from tapefit.sources.stored_table import StoredTable

SCHEMAS = {
    "observations": (
        "row_id bigint, ticker string, file_month string, saved_at timestamp, ticker_date string, "
        "alert_filter_name string, alert_value string, filter_value1 string, filter_value2 string"
    ),
    "scanner_pages": (
        "fetch_id bigint, ticker string, page_date date, fetched_at timestamp, http_status int, "
        "html string"
    ),
    "past_results": (
        "row_id bigint, ticker string, file_name string, saved_at timestamp, ticker_date string, "
        "target_field string, r2_value double, coefficient_field string, coefficient_value double"
    ),
    "past_predictions": (
        "row_id bigint, ticker string, file_name string, date_value int, actual double, "
        "predicted double"
    ),
    "watchlists": "list_name string, ticker string",
    "alert_names": "alert string",
    "field_catalog": "line_no bigint, target_name string, input_name string",
    "field_roles": "line_no bigint, alert_filter_name string, input_target string",
}

# Schemas of the manually maintained CSV files, applied by position. Header rows are skipped.
CSV_SCHEMAS = {
    "watchlists": "ticker string",
    "alert_names": "alert string",
    "field_catalog": "target_name string, input_name string",
    "field_roles": "alert_filter_name string, input_target string",
}


def column_names(table: str) -> list[str]:
    """Return an input table's column names in schema order."""
    return [column.split()[0] for column in SCHEMAS[table].split(",")]


def checksum(df: DataFrame) -> Column:
    """Return an aggregate checksum over all columns that is independent of row order."""
    return F.sum(xxhash64(*df.columns).cast("decimal(20)"))


def digest(*values) -> str:
    """Return the SHA-256 hex digest of the `repr` of plain Python values."""
    return hashlib.sha256(repr(values).encode()).hexdigest()


@dataclass(frozen=True)
class Inputs:
    """A folder of `<table>.parquet` inputs, with optional CSV overrides for the reference tables.

    `typed_table` is the output path of a loading job, which downstream jobs read instead of raw rows.
    `list_name` selects one watchlist; by default, tickers from all watchlists are used.
    """

    spark: SparkSession
    folder: str
    watchlist_csv: str | None = None
    alerts_csv: str | None = None
    catalog_csv: str | None = None
    roles_csv: str | None = None
    typed_table: str | None = None
    list_name: str | None = None

    @classmethod
    def of(cls, spark: SparkSession, data: "Inputs | str") -> "Inputs":
        """Resolve a folder path or existing instance to `Inputs` and tune the session for it."""
        apply_defaults(spark)
        inputs = data if isinstance(data, Inputs) else cls(spark, str(data))
        observations_path = (
            inputs.typed_table or f"{inputs.folder}/observations.parquet"
        )
        limit_task_sizes(spark, SharedPath(spark, observations_path).size())
        return inputs

    def path(self, name: str) -> SharedPath:
        """Return a table's path, failing fast if it doesn't exist."""
        path = SharedPath(
            self.spark, self._csv_file(name) or f"{self.folder}/{name}.parquet"
        )
        if not path.exists():
            raise FileNotFoundError(f"{name} not found at {path}")
        return path

    def table(self, name: str) -> DataFrame:
        """Read a raw table, including duplicate and invalid rows."""
        path = str(self.path(name))
        if not self._csv_file(name):
            return self.spark.read.schema(SCHEMAS[name]).parquet(path)
        # A multi-line CSV file is read by a single task, so the generated IDs follow line order.
        df = self.spark.read.csv(path, CSV_SCHEMAS[name], **READ_OPTIONS).select(
            "*",
            col("_metadata.file_name").alias("list_name"),
            (monotonically_increasing_id() + 1).alias("line_no"),
        )
        return df.select(*column_names(name))

    def typed(self) -> StoredTable | None:
        """Return the typed observations table, if one is configured."""
        return StoredTable(self.spark, self.typed_table) if self.typed_table else None

    def watchlist_lines(self) -> DataFrame:
        """Return the watchlist rows with a non-null ticker, filtered by `list_name` if set."""
        df = self.table("watchlists").dropna(subset="ticker")
        return df.filter(col("list_name") == self.list_name) if self.list_name else df

    def tickers(self) -> DataFrame:
        """Return the distinct watchlist tickers, without normalising them."""
        return self.watchlist_lines().select("ticker").distinct()

    def may_be_watched(self) -> Column:
        """Build a pushdown predicate for the selected watchlist that stays small for any list size.

        It uses one ticker range per first character, so the join with `tickers` is still required.
        """
        if not (self.watchlist_csv or self.list_name):
            return lit(True)
        by_first_char = self.watchlist_lines().groupBy(
            least(F.ascii("ticker"), lit(128))
        )
        ranges = sorted(by_first_char.agg(F.min("ticker"), F.max("ticker")).collect())
        predicates = [col("ticker").between(lower, upper) for _, lower, upper in ranges]
        return functools.reduce(operator.or_, predicates, lit(False))

    def pruned_table(self, name: str) -> DataFrame:
        """Read a table pruned to the watchlist's ticker ranges. Other tickers may remain."""
        return self.table(name).filter(self.may_be_watched())

    def alerts(self) -> list[str]:
        """Return the alert allow-list."""
        return parse_allowed_alerts(self.table("alert_names"))

    def targets(self) -> list[Target]:
        """Return the catalog's targets with their allowed inputs."""
        return parse_catalog_targets(self.table("field_catalog"))

    def roles(self) -> FieldRoles:
        """Return the input and target fields from the role dictionary."""
        return field_roles(self.table("field_roles"))

    def fingerprint(self, tables: list[str], *parameters) -> str:
        """Hash the tables' file metadata and the job parameters to detect up-to-date outputs."""
        files = list_leaf_files(self.spark, *map(self.path, tables))
        return digest(sorted(map(tuple, files.collect())), self.list_name, parameters)

    def _csv_file(self, name: str) -> str | None:
        return {
            "watchlists": self.watchlist_csv,
            "alert_names": self.alerts_csv,
            "field_catalog": self.catalog_csv,
            "field_roles": self.roles_csv,
        }.get(name)


DataSource = Inputs | str
