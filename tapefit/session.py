"""Spark session configuration, shared scratch storage and checkpointing."""

import contextlib
import contextvars
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tapefit.sources.filesystem import SharedPath

INPUT_BYTES_PER_PARTITION = 32 << 20
MAX_SHUFFLE_PARTITIONS = 200_000
# An observation row takes about 5 bytes in Parquet, but over 100 in an aggregation or sort.
LINE_BYTES_PER_PARTITION = 2 << 20
LINE_TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

_temp_folders = contextvars.ContextVar("short_lived_folders")


def create_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session configured for the jobs. `settings` override the library defaults."""
    builder = (
        SparkSession.builder.appName("tapefit")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply tuning defaults for config keys that are unset. None of them affects results."""
    defaults = {
        # Scanner data is highly compressed and expensive to process per byte, so Spark's minimum
        # task sizes would leave cores idle on a single month or a short watchlist.
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        # Split skewed ticker partitions in joins, even if that adds a shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # There are many small ticker folders, so batch many of them into each listing task.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            4 * get_total_cores(spark)
        ),
        # Jobs and micro-batches share most steps; omitting the ID lets them reuse compiled code.
        "spark.sql.codegen.useIdInClassName": "false",
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the initial shuffle partition count from the input size, unless already configured.

    Adaptive query execution (AQE) coalesces the partitions if a shuffle turns out to be small.
    """
    initial_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if all(
        spark.conf.get(key, None) is None
        for key in (initial_key, "spark.sql.shuffle.partitions")
    ):
        num_partitions = min(
            input_bytes // INPUT_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
        )
        spark.conf.set(initial_key, max(num_partitions, 2 * get_total_cores(spark)))


def limit_task_sizes(spark: SparkSession, line_bytes: int) -> None:
    """Cap task sizes so the task count scales with observation volume. Configured sizes are kept.

    The initial shuffle partition count is only ever increased; AQE coalesces small partitions.
    """
    for key, value in LINE_TASK_SIZES.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    initial_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    current_partitions = spark.conf.get(initial_key, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    required_partitions = min(
        line_bytes // LINE_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
    )
    if required_partitions > int(current_partitions):
        spark.conf.set(initial_key, required_partitions)


def get_total_cores(spark: SparkSession) -> int:
    """Return the number of tasks the application can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which all executors reach and none owns."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that the whole cluster shares"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tapefit-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder under the checkpoint directory that is deleted on application exit."""
    folder = (
        SharedPath(spark, get_checkpoint_dir(spark)) / f"tapefit-{uuid.uuid4().hex}"
    )
    folder.make_temporary_folder()
    _temp_folders.get([]).append(folder)
    return str(folder)


@contextlib.contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete scratch folders created in the block on exit, so they don't accumulate in loops."""
    folders: list[SharedPath] = []
    token = _temp_folders.set(folders)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialise(rows: DataFrame) -> DataFrame:
    """Truncate lineage by checkpointing to shared storage, so the data survives executor loss."""
    return _checkpoint_to_parquet(rows, create_scratch_folder(rows.sparkSession))


class RollingCheckpoint:
    """Checkpoints each iteration of a loop, then deletes the previous checkpoint."""

    def __init__(self):
        self._folder = None

    def __call__(self, rows: DataFrame) -> DataFrame:
        previous_folder, self._folder = self._folder, create_scratch_folder(
            rows.sparkSession
        )
        checkpointed_df = _checkpoint_to_parquet(rows, self._folder)
        if previous_folder:
            SharedPath(rows.sparkSession, previous_folder).remove()
        return checkpointed_df


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
    return [future.result() for future in futures]


def _checkpoint_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
