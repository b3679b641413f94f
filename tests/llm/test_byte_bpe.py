"""Tests for byte-level BPE: parity with tiktoken and round-trip decoding."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as some

from tapefit.functions.literals import create_local_dataframe
from tapefit.llm import byte_bpe, queries
from tapefit.llm.tasks import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_mixed_character_texts,
    get_physical_plan,
    collect_sorted_tuples,
    unpacked,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(get_tokenizer_path(queries.BYTE_VOCABULARY))


def make_reference_encoder(ranks, pattern=byte_bpe.SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, ranks):
    long_word = "".join(random.Random(1).choices("etaoinsh", k=150_000))
    texts = [
        *EDGE_CASE_TEXTS,
        long_word,
        "a" * 50_001,
        " " * 3000 + "x",
        "word " * 60_000,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "ids", "n_tokens", "decoded"
    )
    rows = byte_bpe.decode_ids(
        byte_bpe.encode_texts(docs_df.union(docs_df), ranks), ranks
    ).collect()
    assert len(rows) == 2 * len(texts) and rows[0]["id"] == "mine"
    encode = make_reference_encoder(ranks)
    for row in rows:
        expected = encode(row.text or "")
        assert unpacked(row.ids) == expected and row.n_tokens == len(expected)
        assert row.decoded == (row.text or "").encode()


def test_query_returns_digests_for_every_document(spark, small_data, ranks):
    def digest(data):
        return hashlib.sha256(data).hexdigest()

    encode = make_reference_encoder(ranks)
    expected = []
    for row in (
        queries.read_table(spark, small_data, "documents").orderBy("doc_id").collect()
    ):
        ids = np.array(encode(row.text), "<u4")
        expected.append(
            (row.doc_id, len(ids), digest(ids.tobytes()), digest(row.text.encode()))
        )
    result_df = queries.byte_bpe_round_trip(spark, small_data)
    assert "Exchange" not in get_physical_plan(result_df)
    assert collect_sorted_tuples(result_df) == expected


@settings(deadline=None, database=None, max_examples=150)
@given(
    tokens=some.lists(
        some.text("ab", min_size=2, max_size=5), unique=True, max_size=25
    ),
    words=some.lists(some.text("ab", max_size=40), max_size=4),
)
def test_merge_breaks_ties_leftmost_and_handles_new_lower_rank_pairs(tokens, words):
    ranks = {bytes([value]): value for value in range(256)}
    ranks |= {token.encode(): 256 + 97 * i for i, token in enumerate(tokens)}
    queue = byte_bpe.RankQueue(max(ranks.values()) + 1)
    merged = byte_bpe.merge_bytes([word.encode() for word in words], ranks, queue)
    assert list(map(unpacked, merged)) == list(
        map(make_reference_encoder(ranks, ".+"), words)
    )
    assert not queue.root and not any(queue.leaves)


@pytest.mark.parametrize("pattern", [byte_bpe.SPLIT_PATTERN, r"\S+\s*|\s+"])
def test_pretokenization_preserves_token_ids(ranks, pattern):
    texts = generate_mixed_character_texts()
    encoded = pa.array(
        byte_bpe.make_text_encoder(ranks, pattern)(pa.array(texts, pa.binary()))
    )
    assert list(map(unpacked, encoded.to_pylist())) == list(
        map(make_reference_encoder(ranks, pattern), texts)
    )


def test_splitting_matches_tiktoken_for_newer_unicode_letters_and_digits(ranks):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    known_bytes = bytes(
        make_reference_encoder({bytes([n]): n for n in range(256)}, r"[\p{L}\p{N}]")(
            all_chars
        )
    )
    unknown_chars = sorted(
        set(regex.findall(r"[\p{L}\p{N}]", all_chars)).difference(known_bytes.decode())
    )
    texts = [
        f"it{char}'s é{char}., 1{char}'re \n\n{char}"
        for char in [*unknown_chars, "\U000effff"]
    ]
    encoded = byte_bpe.make_text_encoder(ranks, byte_bpe.SPLIT_PATTERN)(
        pa.array(texts, pa.binary())
    )
    assert list(map(unpacked, encoded.to_pylist())) == list(
        map(make_reference_encoder(ranks), texts)
    )


def test_decode_handles_null_unknown_and_truncated_ids(spark, ranks):
    values = [
        None,
        b"",
        (10**6).to_bytes(4, "little"),
        b"\x01",
        ranks[b"a"].to_bytes(4, "little"),
    ]
    df = create_local_dataframe(
        spark, list(enumerate(values)), "number int, ids binary"
    )
    decoded = [row[2] for row in collect_sorted_tuples(byte_bpe.decode_ids(df, ranks))]
    assert decoded == [b"", b"", None, None, b"a"]


def test_empty_input_returns_no_rows(spark, ranks):
    assert byte_bpe.decode_ids(
        byte_bpe.encode_texts(make_documents_df(spark, []), ranks), ranks
    ).isEmpty()


def test_rejects_invalid_vocabulary_and_pattern(spark, ranks):
    with pytest.raises(ValueError, match="256 bytes"):
        byte_bpe.encode_texts(make_documents_df(spark, []), {b"a": 0})
    with pytest.raises(ValueError, match="capturing"):
        byte_bpe.encode_texts(make_documents_df(spark, []), ranks, "(a)|b")
