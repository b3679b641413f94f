"""Vectorised word shingle hashing for batches of texts, avoiding a Python object per word."""

import numpy as np
import pyarrow as pa
import xxhash

HASH_BITS = 56
# Words up to this many bytes use vectorised hashing, eight bytes at a time.
SHORT_WORD_BYTES = 32
# The multipliers of the SplitMix64 finaliser.
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> list[np.ndarray]:
    """Return each UTF-8 text's distinct shingle hashes, sorted with longer (rarer) shingles first.

    A-Z are lower-cased and words are split on ASCII whitespace. A non-blank text with fewer than
    `shingle_size` words produces one shingle.
    """
    texts = texts.to_numpy(zero_copy_only=False)
    data = b" ".join([b"", *texts, b" " * 8]).lower()
    codes = np.frombuffer(data, np.uint8)
    is_space = (codes == ord(" ")) | (codes - ord("\t") < 5)
    starts, ends = (np.flatnonzero(is_space[:-1] != is_space[1:]) + 1).reshape(-1, 2).T
    n_words = np.diff(
        np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)]))
    )

    # Pad each text with empty words so that short texts still fill one shingle.
    padding_offsets = np.arange(len(texts)) * shingle_size
    positions = np.arange(len(starts)) + np.repeat(padding_offsets, n_words)
    n_positions = len(starts) + len(texts) * shingle_size
    word_hashes = np.zeros(n_positions + shingle_size, np.uint64)
    lengths = np.zeros(n_positions + shingle_size + 1, np.uint64)
    word_hashes[positions], lengths[positions + 1] = (
        _hash_words(data, starts, ends - starts),
        ends - starts,
    )

    shingle_hashes = np.zeros(n_positions, np.uint64)
    for offset in range(shingle_size):
        shingle_hashes ^= shingle_hashes >> 32
        shingle_hashes ^= word_hashes[offset : offset + n_positions]
        shingle_hashes *= _MULTIPLIERS[0]
    prefix_sums = lengths.cumsum()
    inverted_lengths = 127 - np.minimum(
        prefix_sums[shingle_size : shingle_size + n_positions]
        - prefix_sums[:n_positions],
        127,
    )
    shingles = (
        inverted_lengths << HASH_BITS | shingle_hashes >> (64 - HASH_BITS)
    ).view(np.int64)

    slice_starts = n_words.cumsum() - n_words + padding_offsets
    slice_ends = slice_starts + np.maximum(n_words - shingle_size + 1, n_words > 0)
    return [
        _deduplicate_shingles(shingles[start:end])
        for start, end in zip(slice_starts.tolist(), slice_ends.tolist())
    ]


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = lengths.astype(np.uint64) * _MULTIPLIERS[1]
    pending = np.arange(len(starts))
    for offset in range(0, SHORT_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        excess_bits = (64 - 8 * np.minimum(remaining_bytes, 8)).astype(np.uint64)
        state = (
            hashes[pending] ^ uint64_windows[starts[pending] + offset] << excess_bits
        )
        for multiplier in _MULTIPLIERS:
            state *= multiplier
            state ^= state >> 31
        hashes[pending], pending = state, pending[remaining_bytes > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes


def _deduplicate_shingles(shingles: np.ndarray) -> np.ndarray:
    shingles.sort()
    is_first = np.ones(len(shingles), bool)
    np.not_equal(shingles[1:], shingles[:-1], out=is_first[1:])
    return shingles[is_first]
