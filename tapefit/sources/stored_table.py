"""Tables with atomic commits, used for merges and for stages that are skipped on restart.

Spark's overwrite modes delete the old files before the new ones are in place, cannot read the table
being written, and cannot empty a partition. Each update is therefore a regular partitioned Spark
write to a new folder, followed by a small manifest that lists the active folders:

    downloads/_manifests/00000002.json
    downloads/version=1-3f9a61c2/file_month=202108/part-....parquet
    downloads/version=2-8b07de15/file_month=202109/part-....parquet

A job that stops before writing its manifest leaves the table unchanged. Concurrent writers are not
supported. Outputs that do not need atomic commits use plain folders; see `part_folder`.
"""

import json
import math
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType

from tapefit.session import materialise
from tapefit.sources.filesystem import SharedPath

BUCKETS_SETTING = "spark.tapefit.tickerBuckets"
BUCKET_BYTES_SETTING = "spark.tapefit.bucketBytes"
BUCKET_BYTES = 256 << 20
MAX_APPENDS = 32
# Target size of each partition slice in an upsert, in incoming groups or stored bytes.
GROUPS_PER_SLICE = 4_000
SLICE_BYTES = 2 << 20
MAX_BROADCAST_GROUPS = 2_000_000
# The folder name Spark uses for an empty partition value.
EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version (0 if never written), including approximate folder sizes."""

    buckets: int
    version: int = 0
    schema: dict | None = None
    folders: dict[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    @property
    def file(self) -> str:
        """The manifest's path relative to the table root."""
        return f"_manifests/{self.version:08d}.json"


class StoredTable:
    """A Parquet table partitioned by non-null month or day columns.

    With `by_ticker`, large partitions are bucketed by ticker, so updating a few tickers rewrites
    only their buckets; partitioning by ticker would create millions of small files. `order` sets
    the sort order within each file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partition_by: Sequence[str] = (),
        by_ticker: bool = False,
        order: Sequence[Column | str] = (),
    ):
        self._spark = spark
        self._root = SharedPath(spark, path)
        self._partition_by = list(partition_by)
        self._by_ticker = by_ticker
        self._order = ["ticker", *order] if by_ticker else list(order)
        self._written_here: set[str] = set()

    def manifest(self) -> Manifest:
        """Return the manifest of the current version."""
        latest = self._root.last_match("_manifests/*.json")
        if latest:
            return Manifest(**json.loads((self._root / latest).read_text()))
        return Manifest(buckets=int(self._spark.conf.get(BUCKETS_SETTING, "1")))

    def folders(self) -> list[str]:
        """List the current version's data folders, for external readers."""
        return [f"{self._root}/{folder}" for folder in self.manifest().folders]

    def unused_folders(self) -> list[str]:
        """List the folders left by superseded versions and aborted writes, for cleanup."""
        active_folders = self._existing(self.manifest()).folders
        depth = max((folder.count("/") for folder in active_folders), default=0)
        all_folders = set(self._root.glob("version=*" + "/*=*" * depth))
        return [
            f"{self._root}/{folder}"
            for folder in sorted(all_folders.difference(active_folders))
        ]

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        manifest = self.manifest()
        return self._read(manifest, manifest.folders)

    def read_groups(self, group_keys: DataFrame) -> DataFrame:
        """Read the rows matching `group_keys`, pruning partitions that cannot contain them."""
        manifest = self.manifest()
        return _filter_by_groups(
            self._read(manifest, self._folders_of(manifest, group_keys)), group_keys
        )

    def overwrite(self, rows: DataFrame, **notes) -> DataFrame:
        """Overwrite the whole table and return the stored rows."""
        manifest = self.manifest()
        return self._publish(manifest, rows, manifest.folders, notes)

    def replace_groups(
        self, rows: DataFrame, group_keys: DataFrame, **notes
    ) -> DataFrame:
        """Replace the rows matching `group_keys` with `rows` and return the stored replacements.

        Groups with no replacement in `rows` are deleted.
        """
        return self._replace(group_keys, lambda existing_df: rows, notes)

    def merge(
        self,
        rows: DataFrame,
        group_keys: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        **notes,
    ) -> DataFrame:
        """Apply `merge_fn` to the groups' existing rows plus `rows`; store and return the result.

        Every row must match `group_keys`. Other rows in the same partitions are copied unchanged.
        """

        def merge_with_existing(existing_df: DataFrame | None) -> DataFrame:
            return merge_fn(
                rows
                if existing_df is None
                else existing_df.union(rows.select(*existing_df.columns))
            )

        return self._replace(group_keys, merge_with_existing, notes)

    def upsert(
        self,
        rows: DataFrame,
        group_keys: DataFrame,
        aggregate_fn: Callable[[DataFrame, list[str]], DataFrame],
        **notes,
    ) -> None:
        """Merge into a `by_ticker` table, using one shuffle for both aggregation and file layout.

        `group_keys` contains the ticker and partition columns. `aggregate_fn(rows, keys)` must
        aggregate within those, also group by the extra `keys`, and be idempotent.
        """
        manifest = self._with_enough_buckets()
        affected_folders = self._folders_of(manifest, group_keys)
        group_counts = group_keys.groupBy(
            *self._partitioning(manifest, group_keys).values()
        ).count()
        n_slices = (group_counts.agg(F.max("count")).first()[0] or 1) / GROUPS_PER_SLICE
        unchanged_df = None
        if affected_folders:
            existing_df, unchanged_df = self._set_aside(
                manifest, affected_folders, group_keys
            )
            rows = existing_df.union(rows.select(*existing_df.columns))
            if unchanged_df is None:
                n_slices += (
                    max(manifest.folders[folder] for folder in affected_folders)
                    / SLICE_BYTES
                )
        # The slice count is a multiple of the bucket count, so each slice maps to a single bucket.
        slice_no = pmod(xxhash64("ticker"), lit(manifest.buckets * math.ceil(n_slices)))
        repartitioned_df = rows.withColumn("slice_no", slice_no).repartition(
            *self._partition_by, "slice_no"
        )
        rows = aggregate_fn(repartitioned_df, ["slice_no"]).drop("slice_no")
        rows = rows if unchanged_df is None else rows.unionByName(unchanged_df)
        self._publish(manifest, rows, affected_folders, notes, laid_out=True)

    def append_new(
        self, rows: DataFrame, key: list[str], within: DataFrame | None = None
    ) -> None:
        """Append the rows whose key is not already in the table.

        Finding the affected partitions scans `rows`, or `within` if given: a DataFrame that covers
        all their months and tickers and is cheaper to compute. Nothing is rewritten until those
        partitions span `MAX_APPENDS` writes, at which point they are compacted.
        """
        manifest = self.manifest()
        affected_folders = self._folders_of(
            manifest, rows if within is None else within
        )
        folders_to_compact = (
            affected_folders
            if len(_get_write_folders(affected_folders)) >= MAX_APPENDS
            else []
        )
        if affected_folders:
            rows = rows.join(
                self._read(manifest, affected_folders), key, "left_anti"
            ).select(*rows.columns)
        if folders_to_compact:
            rows = rows.unionByName(self._read(manifest, folders_to_compact)).hint(
                "rebalance"
            )
        self._publish(manifest, rows, folders_to_compact, {})

    def _set_aside(
        self, manifest: Manifest, folders: Collection[str], group_keys: DataFrame
    ) -> tuple[DataFrame, DataFrame | None]:
        """Split existing rows into those that may match `group_keys` and those needing no shuffle.

        The split uses the key hashes found in both existing and incoming data. It is skipped,
        returning (all rows, None), if the data is small or there are too many hashes to broadcast.
        It is also skipped periodically so that small files get compacted.
        """
        existing_df = self._read(manifest, folders)
        is_small = sum(manifest.folders[folder] for folder in folders) < SLICE_BYTES
        if is_small or manifest.version % MAX_APPENDS == 0:
            return existing_df, None
        group_hash = xxhash64(*group_keys.columns)
        existing_hashes, incoming_hashes = (
            df.select(group_hash.alias("group_hash"))
            for df in (existing_df, group_keys)
        )
        matched_hashes = materialise(
            existing_hashes.distinct().join(incoming_hashes.hint("merge"), "group_hash")
        )
        if matched_hashes.count() > MAX_BROADCAST_GROUPS:
            return existing_df, None
        return tuple(
            existing_df.join(
                broadcast(matched_hashes), group_hash == col("group_hash"), how
            )
            for how in ("left_semi", "left_anti")
        )

    def _with_enough_buckets(self) -> Manifest:
        """Return the current manifest, rebucketing first if the mean bucket size exceeds the limit.

        Rebucketing at least doubles the bucket count, so each row is rewritten only a few times.
        """
        manifest = self.manifest()
        depth = len(self._partition_by)
        n_partitions = len(
            {tuple(folder.split("/")[1:][:depth]) for folder in manifest.folders}
        )
        bucket_bytes = int(
            self._spark.conf.get(BUCKET_BYTES_SETTING, str(BUCKET_BYTES))
        )
        required_buckets = math.ceil(
            sum(manifest.folders.values()) / max(n_partitions, 1) / bucket_bytes
        )
        if not self._by_ticker or required_buckets <= manifest.buckets:
            return manifest
        resized_manifest = replace(
            manifest, buckets=max(required_buckets, 2 * manifest.buckets)
        )
        self._publish(resized_manifest, self.read(), manifest.folders, manifest.notes)
        return self.manifest()

    def _partitioning(self, manifest: Manifest, rows: DataFrame) -> dict[str, Column]:
        """Return the partition columns that can be derived from `rows`."""
        partition_cols = {
            name: col(name) for name in self._partition_by if name in rows.columns
        }
        if self._by_ticker and manifest.buckets > 1 and "ticker" in rows.columns:
            partition_cols["bucket"] = pmod(xxhash64("ticker"), lit(manifest.buckets))
        return partition_cols

    def _folders_of(self, manifest: Manifest, rows: DataFrame) -> list[str]:
        """List existing partition folders for `rows`. Collects at most days x buckets values."""
        partition_cols = self._partitioning(manifest, rows)
        if not partition_cols or not manifest.folders:
            return list(manifest.folders)
        string_cols = [
            column.cast("string").alias(name) for name, column in partition_cols.items()
        ]
        target_partitions = set(
            map(tuple, rows.select(*string_cols).distinct().collect())
        )

        def parse_partition_values(folder: str) -> tuple[str, ...]:
            values = dict(segment.split("=") for segment in folder.split("/"))
            return tuple(
                unquote(values[name]).replace(EMPTY_PARTITION, "")
                for name in partition_cols
            )

        return [
            folder
            for folder in manifest.folders
            if parse_partition_values(folder) in target_partitions
        ]

    def _existing(self, manifest: Manifest) -> Manifest:
        if not manifest.version:
            raise FileNotFoundError(f"no table has been written to {self._root}")
        return manifest

    def _read(self, manifest: Manifest, folders: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(self._existing(manifest).schema)
        reader = self._spark.read.schema(schema).option("basePath", str(self._root))
        rows = reader.parquet(*(f"{self._root}/{folder}" for folder in folders))
        partition_names = {
            segment.partition("=")[0]
            for folder in folders
            for segment in folder.split("/")
        }
        return rows.select(*schema.names).fillna(
            "", sorted(partition_names.intersection(schema.names))
        )

    def _write(
        self, manifest: Manifest, rows: DataFrame, folder: str, laid_out: bool
    ) -> list[str]:
        """Write `rows` into a new folder and return its partition folders."""
        partition_cols = self._partitioning(manifest, rows)
        if partition_cols:
            # Use a generator instead of a projection: Spark would otherwise constant-fold a literal
            # month out of the sort below, then replace that sort with its own.
            partition_struct = struct(
                *(column.alias(name) for name, column in partition_cols.items())
            )
            rows = rows.select(
                *rows.drop(*partition_cols).columns, inline(array(partition_struct))
            )
        if not laid_out and any(
            rows.schema[name].dataType != StringType() for name in partition_cols
        ):
            # There are too many day and bucket partitions for every task to write to all of them.
            # Unlike a repartition, a rebalance splits a hot ticker's partition across many tasks.
            rows = rows.hint("rebalance", *partition_cols)
        if self._order:
            rows = rows.sortWithinPartitions(*partition_cols, *self._order)
        rows.write.parquet(
            f"{self._root}/{folder}", partitionBy=list(partition_cols) or None
        )
        return self._root.glob(
            "/".join([folder, *(f"{name}=*" for name in partition_cols)])
        )

    def _replace(
        self, group_keys: DataFrame, update_fn: Callable, notes: dict
    ) -> DataFrame:
        """Replace the groups with `update_fn(existing rows)`, passing None if no folder matches."""
        manifest = self._with_enough_buckets()
        affected_folders = self._folders_of(manifest, group_keys)
        if not affected_folders:
            return self._publish(manifest, update_fn(None), [], notes)
        existing_df = self._read(manifest, affected_folders)
        unchanged_df = existing_df.join(group_keys, group_keys.columns, "left_anti")
        rows = update_fn(_filter_by_groups(existing_df, group_keys)).unionByName(
            unchanged_df
        )
        return _filter_by_groups(
            self._publish(manifest, rows, affected_folders, notes), group_keys
        )

    def _publish(
        self,
        manifest: Manifest,
        rows: DataFrame,
        replaced_folders: Collection[str],
        notes: dict,
        *,
        laid_out: bool = False,
    ) -> DataFrame:
        """Write `rows`, commit them in place of `replaced_folders`, and read them back."""
        new_folder = f"version={manifest.version + 1}-{uuid.uuid4().hex[:8]}"
        written_folders = self._write(manifest, rows, new_folder, laid_out)
        retained_folders = sorted(set(manifest.folders).difference(replaced_folders))
        mean_size = (self._root / new_folder).size() // max(len(written_folders), 1)
        folders = {
            name: manifest.folders[name] for name in retained_folders
        } | dict.fromkeys(written_folders, mean_size)
        schema = rows.schema.jsonValue()
        new_manifest = Manifest(
            manifest.buckets, manifest.version + 1, schema, folders, notes
        )
        (self._root / new_manifest.file).create_text(json.dumps(asdict(new_manifest)))

        # Delete obsolete versions, or a stream would accumulate one copy of a month per batch. The
        # previous version is kept for active readers, and output of earlier runs is never deleted.
        retained_paths = {
            manifest.file,
            *manifest.folders,
            *_get_write_folders(manifest.folders),
        }
        for path in self._written_here - retained_paths:
            (self._root / path).remove()
        self._written_here = (self._written_here & retained_paths) | {
            new_manifest.file,
            new_folder,
            *written_folders,
        }
        return self._read(new_manifest, written_folders)


def _get_write_folders(folders: Collection[str]) -> set[str]:
    """Return the top-level version folders (one per write) of the given partition folders."""
    return {folder.partition("/")[0] for folder in folders}


def _filter_by_groups(rows: DataFrame, group_keys: DataFrame) -> DataFrame:
    return rows.join(group_keys, group_keys.columns, "left_semi").select(*rows.columns)
