"""Batch tokenisation that encodes distinct words only, avoiding a Python object per occurrence."""

import itertools
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapefit.llm.tasks import MEMO_ENTRIES

ID_BYTES = 4
WORDS_PER_CALL = 512
MEMO_TEXT_BYTES = 16 << 20

# The possible leading bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3"


class WordEncoder:
    """Encodes texts as packed token ids, calling `encode_new` only for words not in its cache."""

    def __init__(self, encode_new: Callable[[Sequence[bytes]], list[bytes]]):
        self._encode_new = encode_new
        self._known: dict[bytes, bytes] = {}
        self._text_bytes = 0

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each UTF-8 text."""
        words = split_words(texts)
        dict_encoded = words.values.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self.encode_words(distinct_words), pa.binary()).take(
            dict_encoded.indices
        )
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each word."""
        cache = self._known
        if len(cache) >= MEMO_ENTRIES or self._text_bytes >= MEMO_TEXT_BYTES:
            cache.clear()
            self._text_bytes = 0
        cache_misses = itertools.filterfalse(cache.__contains__, words)
        for batch in itertools.batched(cache_misses, WORDS_PER_CALL):
            cache.update(zip(batch, self._encode_new(batch), strict=True))
            self._text_bytes += sum(map(len, batch))
        return list(map(cache.__getitem__, words))


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each UTF-8 text into a list of words that concatenate back to the original.

    A word ends after a run of ASCII letters if another ASCII character follows, and before a space
    not followed by whitespace. The usual BPE split patterns never match across these boundaries.
    """
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy())
    data = b"".join(texts.to_numpy(zero_copy_only=False))
    byte_values = np.frombuffer(data, np.uint8)
    is_letter = (byte_values | 32) - ord("a") < 26
    is_start = np.ones(len(byte_values) + 1, bool)
    is_start[1:-1] = is_letter[:-1] & ~is_letter[1:] & (byte_values[1:] < 128)
    spaces = np.flatnonzero(byte_values[:-1] == ord(" "))
    is_start[spaces] |= ~np.isin(byte_values[spaces + 1], list(_WHITESPACE_LEAD_BYTES))
    # Don't split before a text's last byte: the lookahead there reads into the next text.
    is_start[text_ends[text_ends > 1] - 1] = False
    is_start[text_ends] = True

    starts = np.flatnonzero(is_start).astype(np.int32)
    buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.binary(), len(starts) - 1, buffers)
    return pa.ListArray.from_arrays(
        np.append(0, np.searchsorted(starts, text_ends)), words
    )


def pack_spans(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Pack each span of token ids as little-endian unsigned 32-bit integers."""
    packed = ids.astype("<u4").tobytes()
    spans = zip((starts * ID_BYTES).tolist(), (ends * ID_BYTES).tolist())
    return [packed[start:end] for start, end in spans]
