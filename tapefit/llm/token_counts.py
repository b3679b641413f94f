"""Unigram token counting with a Viterbi pass that never materialises the tokens."""

import re
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tapefit.llm.tasks import WordCache, with_batch_columns, text_bytes

# SentencePiece encodes a space as this marker, and scores an unknown character as the lowest piece
# score minus this penalty.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0

_WORD = re.compile(f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+")


def count_tokens(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """Add `n_tokens`: the number of pieces in the best-scoring segmentation of the normalised text.

    `model_file` must be a SentencePiece model without user-defined symbols. Its pieces and scores
    are read as a unigram vocabulary regardless of how it was trained, so counts for a BPE model
    differ from those of BPE encoding. Scores are summed in double precision and ties favour the
    longer final piece, exactly as in the Unigram model of the tokenizers library.

    A null or empty text has 0 tokens, and long texts are never truncated. All rows are preserved,
    including duplicates, and an existing `n_tokens` column is replaced. Needs no shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        Path(model_file).read_bytes()
    )

    def create_batch_fn():
        counter = UnigramCounter(
            SentencePieceProcessor(model_proto=broadcast_model.value)
        )

        def count_batch(texts: pa.Array):
            return (
                [
                    counter.count(raw.decode(errors="replace"))
                    for raw in texts.to_pylist()
                ],
            )

        return count_batch

    return with_batch_columns(
        docs, text_bytes(text_col), "n_tokens bigint", create_batch_fn
    )


class UnigramCounter:
    """Counts pieces by dynamic programming over the matches of an Aho-Corasick automaton."""

    def __init__(self, model: SentencePieceProcessor):
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_ids = range(model.get_piece_size())
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in piece_ids
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        self._normalise = model.normalize
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._has_byte_pieces = any(map(model.is_byte, piece_ids))
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, False))
        self._automaton.make_automaton()
        # If no token crosses a word boundary, each word can be segmented independently.
        self._words_are_independent = SPACE_MARK in scores and all(
            map(_WORD.fullmatch, scores)
        )
        self._counts = WordCache(self._best_count)

    def count(self, text: str) -> int:
        """Return the number of tokens in a text."""
        normalised = self._normalise(text)
        spans = (
            _WORD.findall(normalised) if self._words_are_independent else [normalised]
        )
        return sum(map(self._counts.__getitem__, spans))

    def _best_count(self, span: str) -> int:
        """Return the token count of the span's best-scoring segmentation.

        Matches are ordered by end position, longest first, and only a strictly higher score
        replaces a path. With byte fallback, an unknown character counts as one token per byte.
        Otherwise, consecutive unknown characters count as one token.
        """
        matches = self._automaton.iter(span)
        if not self._characters.issuperset(span):
            matches = self._with_unknowns(span, matches)
        scores = [0.0] + [float("-inf")] * len(span)
        counts = [0] * len(scores)
        ends_with_unknown = [False] * len(scores)
        for last_index, (length, score, is_unknown) in matches:
            end = last_index + 1
            start = end - length
            if scores[start] + score > scores[end]:
                scores[end], ends_with_unknown[end] = scores[start] + score, is_unknown
                if not is_unknown:
                    counts[end] = counts[start] + 1
                elif self._has_byte_pieces:
                    counts[end] = counts[start] + len(span[last_index].encode())
                else:
                    counts[end] = counts[start] + (not ends_with_unknown[start])
        return counts[-1]

    def _with_unknowns(self, span: str, matches) -> list:
        unknown_piece = (1, self._unknown_score, True)
        unknown_matches = [
            (index, unknown_piece)
            for index, char in enumerate(span)
            if char not in self._characters
        ]
        return sorted([*matches, *unknown_matches], key=lambda match: match[0])
