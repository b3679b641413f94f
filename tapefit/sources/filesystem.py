"""Path utilities for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis


class SharedPath:
    """A file or folder as Spark resolves it: local, on HDFS or in an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    def uri(self) -> str:
        """Return the path as a percent-encoded URI, for non-Hadoop readers."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching `pattern`, relative to this folder."""
        return [self._relative(status) for status in self._matches(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the last entry of `glob(pattern)` without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return self._relative(matches[-1]) if matches else None

    def size(self) -> int:
        """Return the total size in bytes of the files under this path, or 0 if it doesn't exist."""
        return (
            self._fs.getContentSummary(self._path).getLength() if self.exists() else 0
        )

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. The path must not already exist."""
        temp_path = self._path.getParent().suffix(f"/.draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(str(self))

    def move_to(self, target: "SharedPath") -> None:
        """Rename this file or folder, overwriting any existing file at `target`."""
        if not target.exists():
            if not self._fs.rename(self._path, target._path):
                raise OSError(f"cannot move {self} to {target}")
            return
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._path.toUri(), self._fs.getConf()
        )
        context.rename(self._path, target._path, options)

    def copy_to(self, target: "SharedPath") -> None:
        """Copy a small file."""
        copy = self._spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        copy(self._fs, self._path, target._fs, target._path, False, self._fs.getConf())

    def make_temporary_folder(self) -> None:
        """Create this folder and mark it for deletion on exit. It must not already exist."""
        if self.exists():
            raise FileExistsError(str(self))
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete this folder. Use only on folders the caller created in this run."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._path.suffix(f"/{pattern}")) or []

    def _relative(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self}/")


def list_leaf_files(spark: SparkSession, *paths: SharedPath) -> DataFrame:
    """Recursively list the path, length and modification time of every data file in `paths`.

    Spark lists the files in parallel without opening them.
    """
    files = spark.read.load(
        list(map(str, paths)), "binaryFile", recursiveFileLookup=True
    )
    return files.select(
        "path", "length", unix_millis("modificationTime").alias("changed_at")
    )
