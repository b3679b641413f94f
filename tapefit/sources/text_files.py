"""Read and write explicitly named text files on the executors.

The per-ticker CSV files need custom file names, a byte order mark and per-file headers, none of
which Spark's built-in writers support. Spark's built-in readers first collect the full file
listing on the driver, which does not scale when every model has its own file.
"""

import itertools
import posixpath
import uuid
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, when

from tapefit.functions.literals import create_local_dataframe
from tapefit.session import get_total_cores
from tapefit.sources.csv_dialect import to_csv_line
from tapefit.sources.filesystem import SharedPath

BYTE_ORDER_MARK = "\ufeff"
LINES_PER_WRITE = 1000
# Multi-line CSV files are not splittable (one task reads each), so cap the size of each part.
LINES_PER_PART = 250_000
FILES_PER_BATCH = 256
READ_TASKS_PER_CORE = 4


def read_whole_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Return the `path` and `content` of non-hidden files under `folder` that end with `suffix`.

    Top-level entries are distributed across tasks, which list and read them in parallel. Falls
    back to Spark's reader for file systems that PyArrow can't open.
    """
    root = SharedPath(spark, folder)
    schema = "path string, content binary"
    if not root.exists():
        return create_local_dataframe(spark, [], schema)
    uri = _to_arrow_uri(root)
    try:
        pyarrow.fs.FileSystem.from_uri(uri)
    except (pa.ArrowException, OSError):
        options = {"recursiveFileLookup": True, "pathGlobFilter": f"*{suffix}"}
        return spark.read.load(str(root), "binaryFile", **options).select(
            "path", "content"
        )

    def list_root(_: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = _list_visible_entries(*pyarrow.fs.FileSystem.from_uri(uri))
        return map(
            pa.RecordBatch.from_pylist, itertools.batched(entries, FILES_PER_BATCH)
        )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, _ = pyarrow.fs.FileSystem.from_uri(uri)

        def read_recursively(entries: Iterable[dict]) -> Iterator[dict]:
            for entry in entries:
                if entry["is_folder"]:
                    yield from read_recursively(
                        _list_visible_entries(filesystem, entry["path"])
                    )
                elif entry["path"].endswith(suffix):
                    with filesystem.open_input_stream(
                        entry["path"], compression=None
                    ) as stream:
                        yield {"path": entry["path"], "content": stream.read()}

        files = read_recursively(
            entry for batch in batches for entry in batch.to_pylist()
        )
        return map(
            pa.RecordBatch.from_pylist, itertools.batched(files, FILES_PER_BATCH)
        )

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(list_root, "path string, is_folder boolean")
        .repartition(READ_TASKS_PER_CORE * get_total_cores(spark), "path")
        .mapInArrow(read_partition, schema)
    )


def write_text_files(content_df: DataFrame, folder: str) -> int:
    """Write (file, header, text) rows under `folder` and return the number of files."""
    return write_files_lazily(content_df, folder).count()


def write_files_lazily(content_df: DataFrame, folder: str) -> DataFrame:
    """Return a (file, header) DataFrame that writes the (file, header, text) rows when evaluated.

    Each file's rows must be contiguous within one partition; they are streamed, never collected.
    Files are written to a hidden temporary path and then renamed, so readers never see a partial
    file and task retries are idempotent.
    """
    uri = _to_arrow_uri(SharedPath(content_df.sparkSession, folder))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = pyarrow.fs.FileSystem.from_uri(uri)
        rows = itertools.chain.from_iterable(
            zip(*(column.to_numpy(zero_copy_only=False) for column in batch.columns))
            for batch in batches
        )
        written_files = []
        for (name, header), lines in itertools.groupby(rows, key=lambda row: row[:2]):
            path = posixpath.join(root, name)
            temp_path = posixpath.join(
                posixpath.dirname(path), f".draft-{uuid.uuid4().hex}"
            )
            filesystem.create_dir(posixpath.dirname(path))
            with filesystem.open_output_stream(
                temp_path, buffer_size=1 << 16
            ) as stream:
                stream.write(header.encode())
                for chunk in itertools.batched(lines, LINES_PER_WRITE):
                    stream.write(
                        "".join(f"{text}\n" for _, _, text in chunk if text).encode()
                    )
            filesystem.move(temp_path, path)
            written_files.append({"file": name, "header": header})
        if written_files:
            yield pa.RecordBatch.from_pylist(written_files)

    schema = "file string, header string"
    return content_df.select("file", "header", "text").mapInArrow(
        write_partition, schema
    )


def csv_header(line: Column) -> Column:
    """Build a CSV header with a byte order mark, so spreadsheets read the file as UTF-8."""
    return concat(lit(BYTE_ORDER_MARK), line, lit("\n"))


def build_csv_files(
    df: DataFrame,
    stem: Column,
    columns: dict[str, Column],
    order: Sequence[Column | str],
    *,
    split_large: bool = False,
    laid_out: bool = False,
    even_if_empty: Sequence[str] = (),
) -> DataFrame:
    """Format each row as a line of `<stem>.csv`, ready to write. `columns` is keyed by heading.

    Pass `split_large` when file size is unbounded: files are then named `<stem>.part<n>.csv`, and
    Spark splits the rows of an oversized stem across several parts.
    Pass `laid_out` to skip the shuffle when each file or part is already in a single partition.
    Stems in `even_if_empty` get a file even without rows, so stale content is overwritten.
    """
    lines_df = df.withColumns({"stem": stem, "is_line": lit(True)})
    if even_if_empty:
        placeholders_df = create_local_dataframe(
            df.sparkSession, [(name,) for name in even_if_empty], "stem string"
        )
        lines_df = lines_df.unionByName(placeholders_df, allowMissingColumns=True)
    if not laid_out:
        lines_df = (
            lines_df.hint("rebalance", "stem")
            if split_large
            else lines_df.repartition("stem")
        )
    part_suffix = expr(
        f"concat('.part', monotonically_increasing_id() div {LINES_PER_PART})"
    )
    return lines_df.sortWithinPartitions("stem", *order).select(
        concat("stem", part_suffix if split_large else lit(""), lit(".csv")).alias(
            "file"
        ),
        csv_header(to_csv_line(*map(lit, columns))).alias("header"),
        when(col("is_line"), to_csv_line(*columns.values())).alias("text"),
    )


def _to_arrow_uri(path: SharedPath) -> str:
    return path.uri().replace("s3a://", "s3://", 1)


def _list_visible_entries(
    filesystem: pyarrow.fs.FileSystem, folder: str
) -> Iterator[dict]:
    """Yield a folder's entries, skipping the hidden names that Spark's readers also ignore."""
    for entry in filesystem.get_file_info(pyarrow.fs.FileSelector(folder)):
        name = entry.base_name
        if not (name.startswith(".") or (name.startswith("_") and "=" not in name)):
            yield {
                "path": entry.path,
                "is_folder": entry.type == pyarrow.fs.FileType.Directory,
            }
