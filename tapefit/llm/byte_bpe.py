"""Byte-level BPE encoding and decoding, with merges ordered by a hierarchical-bitmap priority queue.

Token ids are packed into one binary value per text as little-endian uint32, the format that
training jobs memory-map. Neither encoding nor decoding requires a shuffle.
"""

import base64
import itertools
from collections.abc import Callable, Iterator, Sequence
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from tokenizers import Regex, pre_tokenizers

from tapefit.llm.tasks import WordCache, with_batch_columns, text_bytes
from tapefit.llm.words import ID_BYTES, WordEncoder, pack_spans

# Pre-tokenizer pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Ranks = dict[bytes, int]


def read_ranks(path: str) -> Ranks:
    """Read a vocabulary file with one base64 token and rank per line. Ranks serve as token ids."""
    with open(path, "rb") as lines:
        entries = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode_texts(
    docs: DataFrame, ranks: Ranks, pattern: str = SPLIT_PATTERN, text_col: str = "text"
) -> DataFrame:
    """Add `ids` and `n_tokens` by encoding each `pattern` match separately, without special tokens.

    The lowest-ranked pair merges first, with ties broken by leftmost position. Null or empty text
    yields no ids. Text is never truncated and is encoded in near-linear time, even if it is a
    single pre-token. Each input row, including duplicates, yields one output row. Existing `ids`
    and `n_tokens` columns are overwritten.
    """
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    if regex.compile(pattern).groups:
        raise ValueError("the split pattern must not have capturing groups")
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)

    def init_encoder():
        encode = make_text_encoder(broadcast_ranks.value, pattern)
        return lambda texts: (encode(texts),)

    encoded = with_batch_columns(docs, text_bytes(text_col), "ids binary", init_encoder)
    return encoded.withColumn("n_tokens", expr(f"length(ids) div {ID_BYTES}"))


def decode_ids(df: DataFrame, ranks: Ranks, ids_col: str = "ids") -> DataFrame:
    """Decode token ids into the binary column `decoded`. A slice of ids may end mid-character.

    Null or empty input yields empty bytes; an unknown or truncated id yields null. Each input row
    yields one output row. An existing `decoded` column is overwritten.
    """
    token_by_rank = {rank: token for token, rank in ranks.items()}
    unknown_id = max(token_by_rank) + 1
    tokens = pa.array(
        [token_by_rank.get(rank) for rank in range(unknown_id + 1)], pa.binary()
    )

    def decode_one(packed: bytes) -> bytes | None:
        if len(packed) % ID_BYTES:
            return None
        parts = tokens.take(np.minimum(np.frombuffer(packed, "<u4"), unknown_id))
        if parts.null_count:
            return None
        return (
            parts.buffers()[2][: parts.total_values_length].to_pybytes()
            if packed
            else b""
        )

    def decode_batch(values: pa.Array):
        return ([decode_one(packed) for packed in values.to_pylist()],)

    return with_batch_columns(
        df, text_bytes(ids_col), "decoded binary", lambda: decode_batch
    )


def make_text_encoder(
    ranks: Ranks, pattern: str
) -> Callable[[pa.Array], Sequence[bytes]]:
    """Return a function that encodes a batch of UTF-8 texts to packed ids, caching recent words.

    The default pattern never matches across words, so it only needs to run on distinct words.
    """
    queue = RankQueue(max(ranks.values()) + 1)
    split = make_pre_tokenizer(pattern)

    def split_and_merge(words: Sequence[bytes]) -> list[bytes]:
        split_words = list(map(split, words))
        ids = iter(
            merge_bytes(list(itertools.chain.from_iterable(split_words)), ranks, queue)
        )
        return [
            b"".join(itertools.islice(ids, len(pre_tokens)))
            for pre_tokens in split_words
        ]

    if pattern == SPLIT_PATTERN:
        return WordEncoder(split_and_merge).encode_texts
    merge = WordEncoder(
        lambda pre_tokens: merge_bytes(pre_tokens, ranks, queue)
    ).encode_words
    return lambda texts: [b"".join(merge(split(text))) for text in texts.to_pylist()]


def make_pre_tokenizer(pattern: str) -> Callable[[bytes], list[bytes]]:
    """Return a function that splits UTF-8 text into the matches of `pattern`.

    `regex` is fast, but recognises Unicode letters and digits that are too new for tiktoken. The
    `tokenizers` engine agrees with tiktoken on those, so it is the fallback for text containing
    any character that it considers unassigned.
    """
    fast_regex = regex.compile(pattern)
    fallback_splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
    unassigned = pre_tokenizers.Split(Regex(r"\p{Cn}"), "removed", invert=True)
    is_unassigned = WordCache(
        lambda char: bool(unassigned.pre_tokenize_str(char))
    ).__getitem__

    def split(raw: bytes) -> list[bytes]:
        if raw.removeprefix(b" ").isalpha() and pattern == SPLIT_PATTERN:
            return [raw]
        text = raw.decode(errors="replace")
        if text.isascii() or not any(map(is_unassigned, text)):
            return list(map(str.encode, fast_regex.findall(text)))
        return [match.encode() for match, _ in fallback_splitter.pre_tokenize_str(text)]

    return split


class RankQueue:
    """Priority queue of candidate merge positions, with one bucket per rank.

    Each leaf bitmap covers 256 buckets and the root has one bit per leaf, so two find-first-set
    operations locate the lowest non-empty rank. Each bucket is a min-heap of positions.
    """

    def __init__(self, n_ranks: int):
        self.buckets = [[] for _ in range(n_ranks)]
        self.leaves = [0] * ((n_ranks >> 8) + 1)
        self.root = self._lowest = 0

    def push(self, rank: int, position: int) -> None:
        """Add a position to the bucket for `rank`."""
        bucket = self.buckets[rank]
        if not bucket:
            self.leaves[rank >> 8] |= 1 << (rank & 255)
            self.root |= 1 << (rank >> 8)
            self._lowest = min(self._lowest, rank)
        heappush(bucket, position)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop the lowest (rank, position) until empty. It is safe to push while iterating."""
        while self.root:
            leaf_idx = _lowest_set_bit(self.root)
            rank = self._lowest = (leaf_idx << 8) + _lowest_set_bit(
                self.leaves[leaf_idx]
            )
            bucket = self.buckets[rank]
            while bucket and self._lowest == rank:
                yield rank, heappop(bucket)
            if not bucket:
                self.leaves[leaf_idx] ^= 1 << (rank & 255)
                if not self.leaves[leaf_idx]:
                    self.root ^= 1 << leaf_idx


def merge_bytes(
    pre_tokens: Sequence[bytes], ranks: Ranks, queue: RankQueue
) -> list[bytes]:
    """Apply BPE merges and return the packed ids of each pre-token.

    Tokens form a doubly linked list indexed by start offset, with no links across pre-tokens. The
    shared queue must be empty on entry and is left empty. A queue entry is skipped as stale if the
    pair at its position no longer has the entry's rank.
    """
    data, get_rank = b"".join(pre_tokens), ranks.get
    bounds = list(itertools.accumulate(map(len, pre_tokens), initial=0))
    next_pos = list(range(1, len(data) + 1))
    prev_pos = list(range(-1, len(data)))
    ids = list(map([ranks[bytes([value])] for value in range(256)].__getitem__, data))
    pair_ranks = [get_rank(data[start : start + 2]) for start in range(len(data))] + [
        None
    ]
    for bound in bounds:
        prev_pos[bound] = pair_ranks[bound - 1] = None
    push = queue.push
    for start, rank in enumerate(pair_ranks):
        if rank is not None:
            push(rank, start)

    for rank, start in queue.drain():
        if pair_ranks[start] != rank:
            continue
        prev_start = prev_pos[start]
        next_start = next_pos[start]
        end = next_pos[start] = next_pos[next_start]
        ids[start], ids[next_start] = rank, -1
        pair_ranks[start] = pair_ranks[next_start] = None
        if prev_pos[end] is not None:
            prev_pos[end] = start
            new_rank = pair_ranks[start] = get_rank(data[start : next_pos[end]])
            if new_rank is not None:
                push(new_rank, start)
        if prev_start is not None:
            new_rank = pair_ranks[prev_start] = get_rank(data[prev_start:end])
            if new_rank is not None:
                push(new_rank, prev_start)

    ids = np.array(ids, int)
    remaining = np.flatnonzero(ids >= 0)
    offsets = np.searchsorted(remaining, bounds)
    # A pre-token found in the vocabulary maps directly to its id, even if no merges produce it.
    return [
        ranks[token].to_bytes(ID_BYTES, "little") if token in ranks else merged
        for token, merged in zip(
            pre_tokens, pack_spans(ids[remaining], offsets[:-1], offsets[1:])
        )
    ]


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
