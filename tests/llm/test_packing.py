"""Tests for sequence packing: token parity with the tokenizers library, validity and efficiency."""

import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from tokenizers import Tokenizer

from tapefit.functions.literals import create_local_dataframe
from tapefit.llm import queries
from tapefit.llm.packing import (
    assemble_sequences,
    tokenise_and_chunk,
    pack_pieces,
    make_text_encoder,
)
from tapefit.llm.packing_plan import plan_packing
from tapefit.llm.tasks import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_mixed_character_texts,
    generate_text,
    collect_sorted_tuples,
    unpacked,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def load_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def validate_and_count_sequences(placements, capacity):
    """Assert (sequence, offset, length) placements are contiguous and fit; count the sequences."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def count_sequences(runs):
    return max(run.first_sequence + run.n_sequences for run in runs)


@pytest.mark.parametrize("vocabulary", [queries.WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(spark, vocabulary):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(rng, 20_000),
        "xy" * 5000,
    ]
    texts += [generate_text(rng, rng.randint(1, 30)) for _ in range(100)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "piece", "ids", "length"
    )
    pieces_df = with_conflicting_columns(
        tokenise_and_chunk(docs_df, get_tokenizer_path(vocabulary), 64),
        "offset",
        "range_no",
    )
    packed_df = pack_pieces(pieces_df, 64, n_groups=8)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    tokens_by_doc = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert (
            row.start == len(tokens_by_doc[row.doc_id]) == 64 * row.piece
            and row.rank == "mine"
        )
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        tokens_by_doc[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    assert list(tokens_by_doc.values()) == list(
        map(load_reference_tokenizer(vocabulary), texts)
    )
    validate_and_count_sequences(
        collect_sorted_tuples(packed_df.select("sequence_id", "offset", "length")), 64
    )


@pytest.mark.parametrize(
    "separator", ["\x01", ""], ids=["with the separator", "without it"]
)
def test_per_word_encoding_matches_reference_tokenizer(separator):
    texts = [
        text.replace("\x01", separator) for text in generate_mixed_character_texts()
    ]
    encode = make_text_encoder(
        Path(get_tokenizer_path(queries.WORD_VOCABULARY)).read_text("utf-8")
    )
    ids_with_eos = [unpacked(ids) + [0] for ids in encode(pa.array(texts, pa.binary()))]
    assert ids_with_eos == list(
        map(load_reference_tokenizer(queries.WORD_VOCABULARY), texts)
    )


def test_query_packs_all_documents_with_minimal_padding(spark, sample_data):
    encode = load_reference_tokenizer(queries.WORD_VOCABULARY)
    expected = []
    for row in (
        queries.read_table(spark, sample_data, "documents").orderBy("doc_id").collect()
    ):
        ids = np.array(encode(row.text), "<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            piece_tokens = ids[start : start + 2048]
            expected.append(
                (
                    row.doc_id,
                    piece,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens.tobytes()),
                )
            )
    rows = collect_sorted_tuples(queries.packed_documents(spark, sample_data))
    assert [row[:5] for row in rows] == expected
    n_sequences = validate_and_count_sequences(
        [(row[5], row[6], row[3]) for row in rows], 2048
    )
    assert n_sequences <= math.ceil(1.005 * sum(row[3] for row in rows) / 2048)


def test_packs_duplicate_rows_and_null_ids(spark):
    rows = [(7, 0, 3)] * 300 + [(None, None, 4)] * 150
    packed_df = pack_pieces(
        create_local_dataframe(spark, rows, PIECES_SCHEMA).repartition(4),
        10,
        small_share=0.2,
    )
    placements = collect_sorted_tuples(
        packed_df.select("sequence_id", "offset", "length")
    )
    assert (
        len(placements) == 450 and validate_and_count_sequences(placements, 10) == 150
    )


def test_empty_input_returns_no_rows_and_invalid_lengths_raise(spark):
    assert queries.build_packing_manifest(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_local_dataframe(
                spark, [(1, 0, 0), (2, 0, None), (3, 0, 11)], PIECES_SCHEMA
            ),
            10,
        )


@settings(deadline=None, database=None)
@given(
    histogram=some.dictionaries(some.integers(1, 40), some.integers(1, 30)),
    n_groups=some.integers(1, 12),
    small_share=some.floats(0, 0.6),
)
def test_plan_assigns_all_pieces_without_gaps_or_overflow(
    histogram, n_groups, small_share
):
    placements = [
        (
            run.first_sequence + sequence_index,
            run.offset + piece_index * run.length,
            run.length,
        )
        for run in plan_packing(histogram, 40, n_groups, small_share)
        for sequence_index in range(run.n_sequences)
        for piece_index in range(run.per_sequence)
    ]
    assert Counter(length for *_, length in placements) == histogram
    assert {placement[0] for placement in placements} == set(
        range(validate_and_count_sequences(placements, 40))
    )


def test_configurations_outperform_best_fit_and_plan_size_is_bounded():
    n_pieces = 10**10
    histogram = {750: n_pieces, 645: 2 * n_pieces}
    runs = plan_packing(histogram, 2048, 256, 0.3)
    assert count_sequences(runs) < 1.005 * n_pieces and len(runs) < 1000
    assert (
        count_sequences(plan_packing(histogram, 2048, 1, small_share=1))
        > 1.16 * n_pieces
    )
