"""Structured Streaming runner that processes a landing directory in micro-batches."""

import json
import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tapefit.functions.literals import create_local_dataframe
from tapefit.session import short_lived_scratch
from tapefit.sources.filesystem import SharedPath, list_leaf_files
from tapefit.sources.inputs import SCHEMAS, DataSource, Inputs, column_names
from tapefit.sources.outputs import OutputFolder

REPLAY_BATCHES = 3
MIN_REPLAY_FILES = 2 * REPLAY_BATCHES
REPLAY_ROWS_PER_FILE = 1_000_000
MAX_FILES_PER_BATCH = 1000
# By default Spark would ignore a file that arrives with a modification time over a week old.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class LandingZone:
    """A source directory for incoming Parquet files.

    Without a trigger `interval` such as "1 minute", a job processes the available files and stops.
    """

    folder: str
    files_per_batch: int = MAX_FILES_PER_BATCH
    interval: str | None = None


class StreamJob:
    """A named streaming job over one input table, checkpointed in its own output directory.

    Without a `landing` zone, the stored input table is replayed in several micro-batches.
    """

    def __init__(
        self,
        name: str,
        table: str,
        spark: SparkSession,
        data: DataSource,
        out_dir: str | None,
        landing: LandingZone | None,
    ):
        self.inputs = Inputs.of(spark, data)
        self.shared_out = OutputFolder(spark, out_dir)
        self.out = OutputFolder(spark, self.shared_out.path(f"streams/{name}"))
        self._spark = spark
        self._table = table
        self._landing = landing or self._replay()

    def run(self, batch_fn: Callable[[DataFrame], None]) -> None:
        """Call `batch_fn` on each micro-batch. A batch may be reprocessed after a restart."""
        stream_df = (
            self._spark.readStream.schema(SCHEMAS[self._table])
            .option("maxFilesPerTrigger", self._landing.files_per_batch)
            .option("maxFileAge", MAX_FILE_AGE)
            .parquet(self._landing.folder)
        )
        checkpoint = self.out.path("checkpoint")
        interval = self._landing.interval
        writer = (
            stream_df.writeStream.foreachBatch(
                lambda batch_df, _: short_lived_scratch()(batch_fn)(batch_df)
            )
            .option("checkpointLocation", checkpoint)
            .trigger(
                **{"processingTime": interval} if interval else {"availableNow": True}
            )
        )
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not SharedPath(self._spark, checkpoint).last_match("commits/[0-9]*"):
            # No batch has been committed yet. Process an empty one so the tables exist for readers.
            batch_fn(create_local_dataframe(self._spark, [], SCHEMAS[self._table]))

    def _replay(self) -> LandingZone:
        """Stage the table's new and modified files, split into enough files for several batches.

        Each load is published atomically as a numbered directory with a source file manifest.
        """
        source = self.inputs.path(self._table)
        landing = SharedPath(self._spark, self.out.path("landing"))
        manifests = [
            (landing / name).read_text()
            for name in landing.glob("[0-9]*/_sources.json")
        ]
        staged_files = {
            tuple(file) for manifest in manifests for file in json.loads(manifest)
        }
        new_files = [
            file
            for file in list_leaf_files(self._spark, source).collect()
            if file not in staged_files
        ]
        if new_files:
            reader = self._spark.read.schema(SCHEMAS[self._table])
            if new_files[0].path != str(source):
                reader = reader.option("basePath", str(source))
            df = reader.parquet(*(file.path for file in new_files)).select(
                *column_names(self._table)
            )
            rows_per_file = min(
                math.ceil(df.count() / MIN_REPLAY_FILES), REPLAY_ROWS_PER_FILE
            )
            temp_dir = landing / f"_draft-{uuid.uuid4().hex}"
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(str(temp_dir))
            (temp_dir / "_sources.json").create_text(json.dumps(new_files))
            temp_dir.move_to(landing / f"{len(manifests) + 1:08d}")
        n_files = len(landing.glob(f"{len(manifests) + bool(new_files):08d}/*.parquet"))
        files_per_batch = min(math.ceil(n_files / REPLAY_BATCHES), MAX_FILES_PER_BATCH)
        return LandingZone(f"{landing}/[0-9]*", max(files_per_batch, 1))
