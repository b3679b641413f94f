"""Tests for stored tables, the checkpoint directory and distributed ranking."""

import random
import statistics
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tapefit import session
from tapefit.functions.literals import create_local_dataframe
from tapefit.operators.ranking import compute_exact_medians, add_global_row_number
from tapefit.sources import stored_table
from tapefit.sources.dictionaries import parse_allowed_alerts
from tapefit.sources.filesystem import SharedPath
from tapefit.sources.part_folder import PartFolder
from tapefit.sources.stored_table import (
    BUCKET_BYTES_SETTING,
    BUCKETS_SETTING,
    StoredTable,
)
from tapefit.sources.text_files import write_text_files
from tests.support import SimulatedJobKill, assert_same_rows, stopping_at

INITIAL_ROWS = [
    (f"T{n}", month, n) for n in range(12) for month in ("202108", "202109", "", "n/a")
]


@pytest.fixture
def rows(spark):
    return lambda *records: create_local_dataframe(
        spark, records, "ticker string, month string, value int"
    )


@pytest.fixture(params=[1, 4], ids=lambda buckets: f"{buckets} buckets")
def table(request, spark, settings, tmp_path, rows):
    settings(BUCKETS_SETTING, str(request.param))
    layout = {"partition_by": ["month"], "by_ticker": True, "order": ["value"]}
    table = StoredTable(spark, tmp_path / "table", **layout)
    table.overwrite(rows(*INITIAL_ROWS))
    # The table must keep its original bucket count when the setting changes.
    settings(BUCKETS_SETTING, "7")
    return table


def test_replace_groups_inserts_updates_and_deletes(table, rows):
    initial_folders = table.folders()
    groups = [("T1", "202109"), ("T1", ""), ("T1", "202110")]
    new_rows = [("T1", "202109", 50), ("T1", "202109", 51), ("T1", "202110", 52)]
    keys_df = rows(*(group + (0,) for group in groups)).drop("value")
    assert_same_rows(table.replace_groups(rows(*new_rows), keys_df), new_rows)
    assert_same_rows(
        table.read(), new_rows + [row for row in INITIAL_ROWS if row[:2] not in groups]
    )
    assert len(set(initial_folders) - set(table.folders())) == 2


def test_replace_groups_can_span_or_empty_partitions(table, rows):
    table.replace_groups(rows(), rows(("T1", "", 0)).select("ticker"))
    table.replace_groups(rows(), rows(("", "202108", 0)).select("month"))
    assert_same_rows(
        table.read(),
        [row for row in INITIAL_ROWS if row[0] != "T1" and row[1] != "202108"],
    )


def test_append_inserts_only_new_keys_without_rewriting(table, rows):
    initial_folders = table.folders()
    table.append_new(
        rows(("T1", "202109", 50), ("NEW", "202109", 51)), ["ticker", "month"]
    )
    assert_same_rows(table.read(), [*INITIAL_ROWS, ("NEW", "202109", 51)])
    assert set(initial_folders) < set(table.folders())


def test_interruption_before_commit_leaves_table_unchanged(table, rows):
    with stopping_at("table", version=2):
        table.overwrite(rows(("T1", "202109", 50)))
    assert_same_rows(table.read(), INITIAL_ROWS)
    assert_same_rows(
        table.overwrite(rows(("T2", "202109", 51))), [("T2", "202109", 51)]
    )


def test_only_old_versions_of_the_same_run_are_removed(spark, tmp_path, rows):
    StoredTable(spark, tmp_path).overwrite(rows(("earlier run", "", 0)))
    table = StoredTable(spark, tmp_path)
    for value in range(4):
        table.overwrite(rows(("this run", "", value)))
    assert sorted(folder.name[len("version=")] for folder in tmp_path.glob("v*")) == [
        *"145"
    ]
    assert sorted(int(file.stem) for file in tmp_path.glob("_manifests/*.json")) == [
        1,
        4,
        5,
    ]


def test_repeated_appends_trigger_compaction(table, rows, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_APPENDS", 3)
    new_rows = [("T1", "202109", value) for value in range(50, 54)]
    extra_folder_counts = []
    initial_folder_count = len(table.folders())
    for row in new_rows:
        table.append_new(rows(row), ["ticker", "value"])
        extra_folder_counts.append(len(table.folders()) - initial_folder_count)
    assert extra_folder_counts == [1, 2, 0, 1]
    assert_same_rows(table.read(), INITIAL_ROWS + new_rows)


def test_replaced_and_uncommitted_folders_are_listed_as_unused(table, rows):
    assert table.unused_folders() == []
    initial_folders = table.folders()
    updates_df = rows(("T1", "202109", 50))
    table.replace_groups(updates_df, updates_df.drop("value"))
    [replaced_folder] = set(initial_folders) - set(table.folders())
    assert table.unused_folders() == [replaced_folder]
    with stopping_at("table", version=3):
        table.overwrite(updates_df)
    assert len(table.unused_folders()) == 2


def test_unused_folders_raises_if_path_is_not_a_table(spark, tmp_path):
    (tmp_path / "v1-of-something-else").mkdir()
    with pytest.raises(FileNotFoundError, match="no table"):
        StoredTable(spark, tmp_path).unused_folders()


def test_merge_resolves_only_the_given_groups(table, rows):
    def sum_with_offset(df):
        sum_col = (F.sum("value") + 100).cast("int").alias("value")
        return df.groupBy("ticker", "month").agg(sum_col)

    updates_df = rows(("T1", "202109", 50), ("NEW", "202110", 7))
    merged_rows = [("T1", "202109", 151), ("NEW", "202110", 107)]
    assert_same_rows(
        table.merge(updates_df, updates_df.drop("value"), sum_with_offset), merged_rows
    )
    assert_same_rows(
        table.read(),
        merged_rows + [row for row in INITIAL_ROWS if row[:2] != ("T1", "202109")],
    )


def test_files_are_sorted_by_ticker_and_sort_columns(table, rows):
    shuffled_df = rows(*((f"T{n % 7}", "", -n) for n in range(200))).repartition(3)
    table.overwrite(shuffled_df.withColumn("month", lit("202109")))
    folders = [Path(folder.removeprefix("file:")) for folder in table.folders()]
    arrow_tables = [
        pq.ParquetFile(file).read()
        for folder in folders
        for file in folder.glob("*.parquet")
    ]
    assert sum(arrow_table.num_rows for arrow_table in arrow_tables) == 200
    for arrow_table in arrow_tables:
        assert arrow_table == arrow_table.sort_by(
            [("ticker", "ascending"), ("value", "ascending")]
        )


def test_bucket_count_scales_with_table_size(table, rows, settings):
    initial_manifest = table.manifest()
    settings(
        BUCKET_BYTES_SETTING, str(sum(initial_manifest.folders.values()) // 4 // 8 + 1)
    )
    updates_df = rows(("T1", "202109", 1))
    table.replace_groups(updates_df, updates_df.drop("value"))
    assert table.manifest().buckets == 8
    assert_same_rows(table.read(), INITIAL_ROWS)
    assert_same_rows(table.read_groups(updates_df.drop("value")), updates_df)


def test_part_folder_stays_readable_after_smaller_or_interrupted_overwrite(
    spark, tmp_path
):
    def read_ids():
        return sorted(row.id for row in spark.read.parquet(str(tmp_path)).collect())

    PartFolder(spark, tmp_path).replace(spark.range(0, 40, numPartitions=4))
    PartFolder(spark, tmp_path).replace(spark.range(50, 60, numPartitions=2))
    assert (
        read_ids() == pq.read_table(tmp_path)["id"].to_pylist() == list(range(50, 60))
    )

    original_move_to = SharedPath.move_to

    def fail_on_second_part(part, target):
        if str(target).endswith(f"{tmp_path.name}/part-000001.parquet"):
            raise SimulatedJobKill
        original_move_to(part, target)

    with mock.patch.object(SharedPath, "move_to", fail_on_second_part), pytest.raises(
        SimulatedJobKill
    ):
        PartFolder(spark, tmp_path).replace(spark.range(70, 79, numPartitions=3))
    assert PartFolder(spark, tmp_path).exists() and read_ids() == list(range(70, 79))


def test_rolling_checkpoint_deletes_previous_checkpoint(spark):
    checkpoint = session.RollingCheckpoint()
    first_df = checkpoint(spark.range(3))
    first_file = Path(first_df.inputFiles()[0].removeprefix("file://"))
    assert checkpoint(first_df.union(first_df)).count() == 6 and not first_file.exists()


def test_materialise_writes_to_checkpoint_dir(spark):
    checkpoint_dir = session.get_checkpoint_dir(spark).removeprefix("file:")
    files = session.materialise(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir in file for file in files)


def test_short_lived_scratch_removes_only_files_created_in_scope(spark):
    def create_checkpoint_file():
        file = session.materialise(spark.range(3)).inputFiles()[0]
        return Path(file.removeprefix("file://"))

    existing_file = create_checkpoint_file()
    with session.short_lived_scratch():
        scoped_files = [
            create_checkpoint_file(),
            *session.run_concurrently(spark, create_checkpoint_file),
        ]
        assert all(file.exists() for file in scoped_files)
    assert existing_file.exists() and not any(file.exists() for file in scoped_files)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(mock_spark)


@pytest.mark.parametrize(
    ("chosen", "input_bytes", "expected"),
    [
        (None, 0, [16]),
        (None, 1 << 40, [32768]),
        (None, 100 << 40, [200_000]),
        ("8", 1 << 40, []),
    ],
)
def test_shuffle_partitions_scale_with_input_size_unless_configured(
    chosen, input_bytes, expected
):
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value, mock_spark.sparkContext.defaultParallelism = (
        chosen,
        8,
    )
    session.tune_shuffle_partitions(mock_spark, input_bytes)
    assert [call.args[1] for call in mock_spark.conf.set.call_args_list] == expected


def test_failed_task_attempts_leave_no_partial_output_in_tables_or_files(
    spark, tmp_path, settings
):
    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 7 and TaskContext.get().attemptNumber() == 0:
                raise OSError("lost on purpose")
            yield batch

    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    ids_df = spark.range(0, 2000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )
    stored_df = StoredTable(spark, tmp_path / "table").overwrite(ids_df)
    assert_same_rows(stored_df, [(i,) for i in range(2000)])

    chunks_df = ids_df.selectExpr(
        "concat(id DIV 250, '.txt') file", "'' header", "string(id) text"
    )
    assert write_text_files(chunks_df, tmp_path / "files") == 8
    files = sorted(tmp_path.glob("files/*.txt"))
    assert [int(line) for file in files for line in file.read_text().split()] == list(
        range(2000)
    )


def test_rejects_oversized_lookup_table(spark, settings):
    settings("spark.sql.pivotMaxValues", "3")
    with pytest.raises(ValueError, match="over 3 lines"):
        parse_allowed_alerts(spark.range(4).selectExpr("string(id) AS alert"))


def test_ranks_and_medians_are_correct_across_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(2)
    groups = {
        "hot": [rng.choice([0.5, rng.random()]) for _ in range(1000)],
        "one": [3.0],
    }
    groups |= {"even": [1.0, 2.0, 4.0, 8.0], "odd": [rng.random() for _ in range(301)]}
    records = [(name, value) for name, values in groups.items() for value in values]
    values_df = create_local_dataframe(
        spark, records, "name string, x double"
    ).repartition(5)

    expected_ranks = [(*record, rank) for rank, record in enumerate(sorted(records), 1)]
    assert_same_rows(
        add_global_row_number(values_df, ["name", "x"], "rank"), expected_ranks
    )
    expected_medians = [
        (name, statistics.median(group_values)) for name, group_values in groups.items()
    ]
    assert_same_rows(
        compute_exact_medians(values_df, ["name"], col("x"), "median"), expected_medians
    )
