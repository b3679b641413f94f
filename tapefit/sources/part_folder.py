"""Plain folders of part files that any tool can read and that each rerun fully overwrites.

Spark's overwrite mode deletes the folder before the new rows are written, and cannot read from the
path it overwrites. Spark therefore writes to a hidden staging folder, whose part files then replace
the old ones under deterministic names. The next run completes an interrupted commit.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tapefit.sources.filesystem import SharedPath


class PartFolder:
    """A folder of `part-<n>.<format>` files in row order. `options` apply to reads and writes."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "parquet", **options
    ):
        self._spark = spark
        self._folder = SharedPath(spark, path)
        self._format = file_format
        self._options = options
        self._move_ready_parts()

    def exists(self) -> bool:
        """Return whether the folder contains any part files."""
        return bool(self._folder.last_match(f"part-*.{self._format}"))

    def read(self, template_df: DataFrame) -> DataFrame:
        """Read the current rows using the schema of `template_df`."""
        return self._spark.read.load(
            str(self._folder), self._format, template_df.schema, **self._options
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the folder with `df` and read it back. Leftover old part files are emptied."""
        staging_dir = self._folder / f"_draft-{uuid.uuid4().hex}"
        df.write.save(str(staging_dir), self._format, **self._options)
        parts = sorted(staging_dir.glob("part-*"), key=lambda name: (len(name), name))
        final_names = [
            f"part-{index:06d}.{self._format}" for index in range(len(parts))
        ]
        for part, name in zip(parts, final_names):
            (staging_dir / part).move_to(staging_dir / name)
        if stale_parts := set(self._folder.glob(f"part-*.{self._format}")).difference(
            final_names
        ):
            df.limit(0).write.save(
                f"{staging_dir}/blank", self._format, **self._options
            )
            empty_part = staging_dir / staging_dir.last_match("blank/part-*")
            for name in stale_parts:
                empty_part.copy_to(staging_dir / name)
        (staging_dir / "_READY").create_text("")
        self._move_ready_parts()
        staging_dir.remove()
        return self.read(df)

    def _move_ready_parts(self) -> None:
        for marker in self._folder.glob("_draft-*/_READY"):
            staging_dir = self._folder / marker.partition("/")[0]
            for name in staging_dir.glob("part-*"):
                (staging_dir / name).move_to(self._folder / name)
