"""Resharding of Parquet tables with minimal data movement.

A layout lists the files in each shard. Spark splits the files into blocks and computes their sizes,
a minimum-cost flow plans the byte transfers between shards, and blocks are assigned to match. Only
files with a moved block are reread and rewritten, without a shuffle. Existing files are never
modified or deleted.
"""

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from heapq import heapify, heapreplace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    pmod,
    sqrt,
    struct,
    xxhash64,
)

from tapefit.functions.literals import create_local_dataframe
from tapefit.llm.transfers import plan_transfers
from tapefit.session import materialise, short_lived_scratch
from tapefit.sources.filesystem import SharedPath

MAX_BROADCAST_ROWS = 1 << 20

Layout = list[list[str]]

_BLOCK_KEY = ["file_no", "block", "part"]


def reshard(
    spark: SparkSession,
    layout: Layout,
    capacities: Sequence[int] | int,
    output_folder: str,
    row_size: Column,
    group_key: Column,
    blocks_per_shard: int = 64,
) -> Layout:
    """Reshard a table to the given capacities, or into that many equal shards if given an int.

    `row_size` is in bytes. The returned layout lists unaffected files at their original paths and
    new files in `output_folder`, which must not exist. A shard may exceed its capacity, but by less
    than one of its blocks. Rows in a file with the same `group_key` stay co-located, unless they
    exceed half a shard.

    A null size counts as 0, and null keys form one group. Duplicate rows are preserved. An empty
    table keeps its first files. All columns are preserved except `shard`, the partition column.
    """
    n_shards = capacities if isinstance(capacities, int) else len(capacities)
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    shard_by_path = _map_files_to_shards(spark, layout)

    def read_with_metadata(files) -> DataFrame:
        return spark.read.parquet(*files).select(
            struct("*").alias("row"),
            col("_metadata.file_path").alias("file"),
            col("_metadata.row_index").alias("row_no"),
            coalesce(row_size.cast("bigint"), lit(0)).alias("size"),
            xxhash64(group_key).alias("group"),
        )

    with short_lived_scratch():
        row_metadata = materialise(read_with_metadata(shard_by_path).drop("row"))
        file_sizes = sorted(row_metadata.groupBy("file").agg(F.sum("size")).collect())
        mean_shard_bytes = max(
            math.ceil(sum(n_bytes for _, n_bytes in file_sizes) / n_shards), 1
        )
        partitioner = _BlockPartitioner(file_sizes, mean_shard_bytes / blocks_per_shard)
        block_sizes = partitioner.block_sizes(row_metadata)
        if partitioner.split_blocks(block_sizes, mean_shard_bytes / 2):
            block_sizes = partitioner.block_sizes(row_metadata)

    paths = [_normalise_uri(file) for file, _ in file_sizes]
    source_shards = [shard_by_path[path] for path in paths]
    shard_capacities = (
        [mean_shard_bytes] * n_shards if isinstance(capacities, int) else capacities
    )
    assignments = assign_blocks_to_shards(block_sizes, source_shards, shard_capacities)
    affected_paths = {
        paths[key[0]]
        for key, shard in assignments.items()
        if shard != source_shards[key[0]]
    }

    new_layout = [[] for _ in range(n_shards)]
    for path, shard in shard_by_path.items():
        if path not in affected_paths and shard < n_shards:
            new_layout[shard].append(path)
    if affected_paths:
        records = [(*key, shard) for key, shard in assignments.items()]
        shard_lookup = _create_lookup_table(
            spark, records, "file_no int, block bigint, part bigint, shard int"
        )
        assigned_rows = partitioner.with_blocks(
            read_with_metadata(sorted(affected_paths))
        ).join(shard_lookup, _BLOCK_KEY)
        rows = assigned_rows.select(
            col("row").withField("shard", col("shard")).alias("row")
        )
        rows.select("row.*").write.partitionBy("shard").parquet(output_folder)
        output_path = SharedPath(spark, output_folder)
        for name in output_path.glob("shard=*/part-*"):
            new_layout[int(re.match(r"shard=(\d+)", name)[1])].append(
                f"{output_path}/{name}"
            )
    return new_layout


def file_layout(df: DataFrame) -> Layout:
    """Return a layout with one shard per file of a Parquet table."""
    return [[_normalise_uri(file)] for file in sorted(df.inputFiles())]


def read_shards(spark: SparkSession, layout: Layout) -> DataFrame:
    """Read a layout, adding `shard` and `slot`, the zero-based row index within the shard.

    Slots follow file order. Existing columns with either name are replaced.
    """
    shard_by_path = _map_files_to_shards(spark, layout)
    df = spark.read.parquet(*shard_by_path)
    rows = df.select(
        struct("*").dropFields("shard", "slot").alias("row"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row_no"),
    )
    file_row_counts = {
        _normalise_uri(file): (file, n)
        for file, n in rows.groupBy("file").count().collect()
    }
    file_offsets = []
    shard_row_counts = defaultdict(int)
    for path, shard in shard_by_path.items():
        if path in file_row_counts:
            file, n_rows = file_row_counts[path]
            file_offsets.append((file, shard, shard_row_counts[shard]))
            shard_row_counts[shard] += n_rows
    rows_with_offsets = rows.join(
        _create_lookup_table(
            spark, file_offsets, "file string, shard int, start bigint"
        ),
        "file",
    )
    return rows_with_offsets.select(
        "row.*", "shard", (col("start") + col("row_no")).alias("slot")
    )


def assign_blocks_to_shards(
    block_sizes: dict[tuple, int],
    source_shards: Sequence[int],
    capacities: Sequence[int],
) -> dict[tuple, int]:
    """Return each block's target shard. Keys of `block_sizes` start with the file number.

    Whole files stay in place where the transfer plan allows. Other blocks are assigned, largest
    first, to their source shard's planned transfer with the most bytes remaining. A block that
    doesn't fit there falls back to the shard with the most remaining capacity.
    """
    file_sizes = defaultdict(int)
    shard_sizes = [0] * (max(source_shards, default=-1) + 1)
    for (file_no, *_), n_bytes in block_sizes.items():
        file_sizes[file_no] += n_bytes
        shard_sizes[source_shards[file_no]] += n_bytes
    transfers = [
        _ShardCapacityHeap(amounts)
        for amounts in plan_transfers(shard_sizes, capacities)
    ]
    capacity_heap = _ShardCapacityHeap(dict(enumerate(capacities)))

    retained_files = set()
    for file_no in sorted(
        file_sizes, key=lambda file_no: (-file_sizes[file_no], file_no)
    ):
        source_shard = source_shards[file_no]
        n_bytes = file_sizes[file_no]
        if transfers[source_shard].left.get(source_shard, -1) >= n_bytes:
            transfers[source_shard].left[source_shard] -= n_bytes
            capacity_heap.left[source_shard] -= n_bytes
            retained_files.add(file_no)

    assignments = {
        key: source_shards[key[0]] for key in block_sizes if key[0] in retained_files
    }
    for key in sorted(
        block_sizes.keys() - assignments.keys(),
        key=lambda key: (-block_sizes[key], key),
    ):
        transfer_heap = transfers[source_shards[key[0]]]
        n_bytes = block_sizes[key]
        shard = transfer_heap.roomiest()
        if (
            shard is None
            or min(transfer_heap.left[shard], capacity_heap.left[shard]) < n_bytes
        ):
            shard = capacity_heap.roomiest()
        if shard in transfer_heap.left:
            transfer_heap.left[shard] -= n_bytes
        capacity_heap.left[shard] -= n_bytes
        assignments[key] = shard
    return assignments


class _ShardCapacityHeap:
    """Max-heap of shards by remaining capacity in bytes.

    Capacities only decrease, so stale entries can be updated lazily when they reach the top.
    """

    def __init__(self, remaining_bytes: dict[int, int]):
        self.left = remaining_bytes
        self._heap = [(-n_bytes, shard) for shard, n_bytes in remaining_bytes.items()]
        heapify(self._heap)

    def roomiest(self) -> int | None:
        while self._heap:
            priority, shard = self._heap[0]
            if -priority == self.left[shard]:
                return shard
            heapreplace(self._heap, (-self.left[shard], shard))
        return None


class _BlockPartitioner:
    """Hash-partitions each file into blocks by group key, and oversized blocks by row index."""

    def __init__(self, file_sizes: Sequence[tuple[str, int]], block_bytes: float):
        self._block_bytes = block_bytes
        self._files = [
            (file, file_no, self._count(n_bytes))
            for file_no, (file, n_bytes) in enumerate(file_sizes)
        ]
        self._oversized = []

    def with_blocks(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        file_lookup = _create_lookup_table(
            spark, self._files, "file string, file_no int, n_blocks bigint"
        )
        oversized_lookup = _create_lookup_table(
            spark, self._oversized, "file_no int, block bigint, n_parts bigint"
        )
        # The square root makes a file's block sizes range from near zero to twice the mean. The
        # small blocks fill leftover capacity, which keeps the shards balanced.
        block = floor(col("n_blocks") * sqrt(pmod("group", lit(1 << 40)) / (1 << 40)))
        return (
            df.join(file_lookup, "file")
            .withColumn("block", block)
            .join(oversized_lookup, ["file_no", "block"], "left")
            .withColumn("part", pmod(xxhash64("row_no"), coalesce("n_parts", lit(1))))
        )

    def block_sizes(self, row_metadata: DataFrame) -> dict[tuple, int]:
        sizes = self.with_blocks(row_metadata).groupBy(*_BLOCK_KEY).agg(F.sum("size"))
        return {tuple(key): n_bytes for *key, n_bytes in sizes.collect()}

    def split_blocks(self, block_sizes: dict[tuple, int], max_bytes: float) -> bool:
        """Mark blocks larger than `max_bytes` for splitting and return whether there are any."""
        self._oversized = [
            (*key[:2], self._count(n))
            for key, n in block_sizes.items()
            if n > max_bytes
        ]
        return bool(self._oversized)

    def _count(self, n_bytes: int) -> int:
        return math.ceil(n_bytes / self._block_bytes)


def _create_lookup_table(
    spark: SparkSession, records: Sequence[tuple], schema: str
) -> DataFrame:
    df = create_local_dataframe(spark, records, schema)
    return broadcast(df) if len(records) <= MAX_BROADCAST_ROWS else df


def _map_files_to_shards(spark: SparkSession, layout: Layout) -> dict[str, int]:
    shard_by_path = {
        str(SharedPath(spark, path)): shard
        for shard, paths in enumerate(layout)
        for path in paths
    }
    if not shard_by_path:
        raise ValueError("a layout needs at least one file")
    return shard_by_path


def _normalise_uri(uri: str) -> str:
    """Convert a file URI reported by Spark to Hadoop's path string format."""
    return unquote(uri).replace(":///", ":/", 1)
