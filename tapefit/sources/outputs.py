"""The output folder for a job's tables, exports and reports."""

import datetime
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, substring_index

from tapefit.session import materialise, create_scratch_folder, short_lived_scratch
from tapefit.sources.filesystem import SharedPath
from tapefit.sources.part_folder import PartFolder
from tapefit.sources.stored_table import StoredTable
from tapefit.sources.text_files import write_text_files, write_files_lazily
from tapefit.sources.ticker_folders import ticker_folder

log = logging.getLogger(__name__)


def scoped_output_path(name: str, month: str | None) -> str:
    """Return an output's partition path for `month`, or for the history if no month is given."""
    return f"{name}/scope={month or 'history'}"


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read an output's current rows from a plain Parquet folder or a table with a manifest."""
    table = StoredTable(spark, path)
    is_plain_parquet = SharedPath(spark, path).exists() and not table.manifest().version
    return spark.read.parquet(str(path)) if is_plain_parquet else table.read()


class OutputFolder:
    """A job's output root: `path`, or a scratch folder if only the returned rows are needed."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._spark = spark
        self._root = str(path) if path else create_scratch_folder(spark)
        self._tables: dict[str, StoredTable] = {}

    def path(self, name: str) -> str:
        """Return the path of a named output in this folder."""
        return f"{self._root}/{name}"

    def ticker_folders(self) -> str:
        """Return the root path for per-ticker CSV exports, shared by all jobs."""
        return self.path("tickers")

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a plain Parquet folder and read it back."""
        return PartFolder(self._spark, self.path(name)).replace(df)

    def replace_tickers(
        self,
        name: str,
        df: DataFrame,
        tickers: DataFrame,
        sort_columns: Sequence[Column | str],
        *,
        unbounded: bool = False,
    ) -> DataFrame:
        """Overwrite the rows for `tickers` in a plain Parquet folder, preserving other tickers.

        Each ticker's rows are written contiguously to one file, ordered by `sort_columns`. If the
        row count per ticker has no limit, pass `unbounded` to let large tickers span several files.
        """
        folder = PartFolder(self._spark, self.path(name))
        output_exists = folder.exists()
        if output_exists:
            df = df.unionByName(folder.read(df).join(tickers, "ticker", "left_anti"))
        sort_columns = ["ticker", *sort_columns]
        partitioned_df = (
            df.repartitionByRange(*sort_columns)
            if unbounded
            else df.repartition("ticker")
        )
        stored_df = folder.replace(partitioned_df.sortWithinPartitions(*sort_columns))
        result_df = (
            stored_df.join(tickers, "ticker", "left_semi")
            if output_exists
            else stored_df
        )
        return result_df.select(*df.columns)

    def export(
        self, kind: str, files: DataFrame, tickers: DataFrame, month: str | None = None
    ):
        """Write (file, header, text) rows to the ticker folders, overwriting previous exports.

        `exports/<kind>` is the manifest of active files. Files for `tickers` and `month` that this
        run doesn't rewrite are truncated to their header, so readers don't pick up stale data.
        """
        manifest = PartFolder(self._spark, self.path(f"exports/{kind}"))
        month_column = lit(month or "").alias("month")
        active_files = write_files_lazily(files, self.ticker_folders()).select(
            substring_index("file", "/", 1).alias("folder"),
            month_column,
            "file",
            "header",
        )
        if manifest.exists():
            active_files = materialise(active_files)
            previous_files = manifest.read(active_files).join(
                active_files, "file", "left_anti"
            )
            run_scope = tickers.select(ticker_folder().alias("folder"), month_column)
            stale_files = previous_files.join(run_scope, run_scope.columns, "left_semi")
            write_text_files(
                stale_files.withColumn("text", lit("")), self.ticker_folders()
            )
            active_files = active_files.unionByName(
                previous_files.join(run_scope, run_scope.columns, "left_anti")
            )
        manifest.replace(active_files)

    def table(self, name: str, **table_options) -> StoredTable:
        """Return a `StoredTable` for merges and restarts. Options apply only on first access."""
        if name not in self._tables:
            self._tables[name] = StoredTable(
                self._spark, self.path(name), **table_options
            )
        return self._tables[name]

    def stage(
        self,
        name: str,
        fingerprint: str,
        build: Callable[[], DataFrame],
        tickers=None,
        **table_options,
    ) -> DataFrame:
        """Return a stage's table, building and writing it first unless its fingerprint matches.

        If a `tickers` DataFrame is given, only those tickers' rows are replaced and read.
        """
        table = self.table(name, **{"by_ticker": tickers is not None, **table_options})
        if table.manifest().notes.get("fingerprint") == fingerprint:
            log.info("%s is up to date", name)
            return table.read() if tickers is None else table.read_groups(tickers)
        with short_lived_scratch():
            if tickers is None:
                return table.overwrite(build(), fingerprint=fingerprint)
            return table.replace_groups(build(), tickers, fingerprint=fingerprint)

    def report(self, name: str, df: DataFrame) -> None:
        """Overwrite `reports/<name>` with the latest run's skipped records or findings."""
        self.publish(f"reports/{name}", df)
        log.info("wrote report %s", self.path(f"reports/{name}"))

    def summarise(self, name: str, **counts: int) -> None:
        """Log a run's counts and save them to the run history as `reports/<name>/<UTC time>.json`."""
        log.info("%s: %s", name, counts)
        now = datetime.datetime.now(datetime.UTC)
        summary_path = SharedPath(
            self._spark, self.path(f"reports/{name}/{now:%Y%m%dT%H%M%S%f}.json")
        )
        summary_path.create_text(json.dumps(counts))
