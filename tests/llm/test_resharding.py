"""Tests for resharding: row preservation, shard balance, minimal data movement and file reuse."""

import itertools
import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from pyspark.sql.functions import col, length

from tapefit.functions.literals import create_local_dataframe
from tapefit.llm import queries
from tapefit.llm.resharding import file_layout, read_shards, reshard
from tapefit.llm.transfers import SINK, SOURCE, min_cost_flow, plan_transfers
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
    write_data_folder,
)


def get_bytes_by_shard(rows):
    """Return the total bytes per shard, asserting that each shard's slots are contiguous from 0."""
    bytes_by_shard = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        bytes_by_shard[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return bytes_by_shard


def test_query_balances_forty_shards_and_colocates_duplicates(spark, sample_data):
    docs = queries.read_table(spark, sample_data, "documents").collect()
    rows = queries.balanced_document_shards(spark, sample_data).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (doc.doc_id, len(doc.text.encode()) + 16, zlib.crc32(doc.text.encode()))
        for doc in docs
    )
    bytes_by_shard = get_bytes_by_shard(rows)
    assert set(bytes_by_shard) == set(range(40)) and max(
        bytes_by_shard.values()
    ) < 1.02 * min(bytes_by_shard.values())
    for _, group in itertools.groupby(
        sorted(rows, key=lambda row: row[2]), lambda row: row[2]
    ):
        duplicates = list(group)
        is_small = sum(row.size for row in duplicates) < bytes_by_shard[0] / 4
        assert not is_small or len({row.shard for row in duplicates}) == 1


def test_handles_edge_case_rows_and_skew_from_duplicates(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *["flood " * 20] * 4000,
        *(generate_text(rng, 20) for _ in range(4000)),
    ]
    records = [*enumerate(texts), (3, "one"), (None, "x")]
    docs_df = with_conflicting_columns(
        create_local_dataframe(spark, records, "doc_id long, text string"),
        "shard",
        "slot",
    )
    folder = write_data_folder(
        tmp_path / "a b%20c", documents=with_conflicting_columns(docs_df, "part")
    )
    rows = queries.balanced_document_shards(spark, folder).collect()
    assert Counter(row.doc_id for row in rows) == Counter([*range(len(texts)), 3, None])
    assert {row[1:4] for row in rows if row.doc_id in (0, 1)} == {(16, 0, "bytes")}
    bytes_by_shard = get_bytes_by_shard(rows)
    assert len(bytes_by_shard) == 40 and max(bytes_by_shard.values()) < 1.03 * min(
        bytes_by_shard.values()
    )


def test_adding_a_shard_moves_only_excess_data_and_reuses_other_files(spark, tmp_path):
    rng = random.Random(2)
    docs_df = make_documents_df(
        spark, [generate_text(rng, 12) for _ in range(6000)]
    ).repartition(24)
    source_df = queries.read_table(
        spark, write_data_folder(tmp_path, documents=docs_df), "documents"
    )
    old_layout = [
        sum(files, []) for files in itertools.batched(file_layout(source_df), 6)
    ]
    size_col = length("text")
    group_key = col("text")
    new_layout = reshard(
        spark, old_layout, 5, str(tmp_path / "five"), size_col, group_key
    )

    old_shard_by_doc = {
        row.doc_id: row.shard for row in read_shards(spark, old_layout).collect()
    }
    resharded_rows = (
        read_shards(spark, new_layout).withColumn("size", size_col).collect()
    )
    assert sorted(row[:2] for row in resharded_rows) == collect_sorted_tuples(source_df)
    bytes_by_shard = get_bytes_by_shard(resharded_rows)
    assert max(bytes_by_shard.values()) < 1.01 * min(bytes_by_shard.values())
    moved_bytes = sum(
        row.size for row in resharded_rows if row.shard != old_shard_by_doc[row.doc_id]
    )
    assert moved_bytes == pytest.approx(bytes_by_shard.total() / 5, rel=0.03)
    assert all(
        len(set(old_files) & set(new_files)) == 4
        for old_files, new_files in zip(old_layout, new_layout)
    )

    oversized_capacities = [bytes_by_shard.total() // 4] * 5
    assert (
        reshard(
            spark,
            new_layout,
            oversized_capacities,
            str(tmp_path / "unused"),
            size_col,
            group_key,
        )
        == new_layout
    )
    assert not (tmp_path / "unused").exists()
    with pytest.raises(ValueError, match="don't fit"):
        reshard(
            spark, new_layout, [10, 10], str(tmp_path / "unused"), size_col, group_key
        )


def test_oversized_document_is_not_split_and_empty_input_returns_no_rows(
    spark, tmp_path
):
    oversized_folder = write_data_folder(
        tmp_path / "few", documents=make_documents_df(spark, ["x" * 500_000, "y", None])
    )
    bytes_by_shard = get_bytes_by_shard(
        queries.balanced_document_shards(spark, oversized_folder).collect()
    )
    assert bytes_by_shard.total() == 500_049 and max(bytes_by_shard.values()) == 500_016
    empty_folder = write_data_folder(
        tmp_path / "none", documents=make_documents_df(spark, [])
    )
    assert queries.balanced_document_shards(spark, empty_folder).collect() == []


@settings(deadline=None, database=None)
@given(
    sizes=some.lists(some.integers(0, 50)), capacities=some.lists(some.integers(0, 50))
)
def test_transfers_respect_capacity_and_minimise_data_movement(sizes, capacities):
    capacities.append(max(sum(sizes) - sum(capacities), 0))
    transfers = plan_transfers(sizes, capacities)
    assert [sum(amounts.values()) for amounts in transfers] == sizes
    bytes_by_shard = sum(map(Counter, transfers), Counter())
    assert all(
        n_bytes <= capacities[shard] for shard, n_bytes in bytes_by_shard.items()
    )
    retained_bytes = sum(
        amounts.get(source_shard, 0) for source_shard, amounts in enumerate(transfers)
    )
    assert retained_bytes == sum(map(min, sizes, capacities))


@settings(deadline=None, database=None)
@given(costs=some.lists(some.integers(0, 9), min_size=16, max_size=16))
def test_min_cost_flow_solves_assignments_that_need_rerouting(costs):
    cost_by_pair = dict(zip(itertools.product("abcd", "wxyz"), costs))
    arcs = [(*pair, 1, cost) for pair, cost in cost_by_pair.items()]
    arcs += [(SOURCE, node, 1, 0) for node in "abcd"] + [
        (node, SINK, 1, 0) for node in "wxyz"
    ]
    flows = min_cost_flow(arcs)
    assignment_costs = (
        sum(map(cost_by_pair.get, zip("abcd", permutation)))
        for permutation in itertools.permutations("wxyz")
    )
    assert sum(flows[pair] for pair in cost_by_pair) == 4
    assert sum(flows[pair] * cost for pair, cost in cost_by_pair.items()) == min(
        assignment_costs
    )
