"""Language identification by a bidirectional GRU over bytes.

A text is read as consecutive windows, the network labels every byte from both sides of its window,
and a document's probabilities are the mean over all its bytes. Windows let thousands of sequences
advance in one matrix product, so a very long text is no slower per byte than a short one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from tapefit.llm import gru
from tapefit.llm.tasks import annotate
from tapefit.operators.ranking import top_rows
from tapefit.session import materialise

UNDETERMINED = "und"
WINDOW_BYTES = 64
WINDOWS_PER_EXAMPLE = 8
WINDOWS_PER_PASS = 2048


@dataclass(frozen=True)
class LanguageModel:
    """The languages that were learned, and the network's weights."""

    languages: list[str]
    weights: gru.Weights


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 4096,
    n_updates: int = 400,
    text: str = "text",
    language: str = "lang",
) -> LanguageModel:
    """Learn from windows spread over at most `max_examples` distinct labelled texts.

    The texts are drawn by their hash, evenly from each language, so neither row order nor copies
    change the model. Rows without a language or a letter teach nothing; if no other row is given,
    the model knows no language.
    """
    labelled = docs.select(
        col(language).cast("string").alias("language"), _readable(text).alias("bytes")
    )
    labelled = labelled.dropna().withColumn("draw", xxhash64("bytes"))
    key = ["language", "draw"]
    in_turn = top_rows(
        labelled.select(key).distinct(), key[:1], key[1:], max_examples, "turn"
    )
    drawn = materialise(in_turn.orderBy("turn", *key).limit(max_examples))

    last_start = greatest(length("bytes") - WINDOW_BYTES, lit(0))
    start = pmod(xxhash64("draw", "window_no"), last_start + 1).cast("int")
    window_no = explode(sequence(lit(1), lit(WINDOWS_PER_EXAMPLE)))
    examples = sorted(
        labelled.join(broadcast(drawn), key, "left_semi")
        .withColumn("window_no", window_no)
        .select("language", substring("bytes", start + 1, WINDOW_BYTES).alias("window"))
        .distinct()
        .collect()
    )
    if not examples:
        return LanguageModel([], {})
    languages, classes = np.unique(
        [row.language for row in examples], return_inverse=True
    )
    windows, _ = _cut_windows([row.window for row in examples])
    return LanguageModel(languages.tolist(), gru.train(windows, classes, n_updates))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the likeliest language of the whole text, and `score`, its probability.

    A text that is null or has no letter is `und` with score 0, as is every text if the model knows
    no language. A tie goes to the first language in alphabetical order. Every row gives one row,
    also a repeated one; columns named like the new ones are replaced. Nothing is shuffled.
    """

    def identify(texts: pa.Array):
        names = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        readable = np.flatnonzero(texts.is_valid())
        if model.languages and len(readable):
            pooled = _pooled_probabilities(model, texts.drop_null().to_pylist())
            names[readable] = np.array(model.languages, object)[pooled.argmax(axis=1)]
            scores[readable] = pooled.max(axis=1)
        return names, scores

    return annotate(
        docs, _readable(text), "lang_pred string, score double", lambda: identify
    )


def _readable(text: str) -> Column:
    return when(col(text).rlike(r"\p{L}"), col(text).cast("binary"))


def _cut_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts by (window, step), each text padded at its end, and whose they are."""
    counts = np.array([-(-len(text) // WINDOW_BYTES) for text in texts])
    symbols = np.full(counts.sum() * WINDOW_BYTES, gru.PADDING, np.int16)
    for text, start in zip(texts, (counts.cumsum() - counts) * WINDOW_BYTES):
        symbols[start : start + len(text)] = np.frombuffer(text, np.uint8)
    return symbols.reshape(-1, WINDOW_BYTES), np.repeat(np.arange(len(texts)), counts)


def _pooled_probabilities(model: LanguageModel, texts: Sequence[bytes]) -> np.ndarray:
    windows, owners = _cut_windows(texts)
    totals = np.zeros((len(texts), len(model.languages)))
    for start in range(0, len(windows), WINDOWS_PER_PASS):
        part = slice(start, start + WINDOWS_PER_PASS)
        by_position = gru.label_positions(
            model.weights, np.ascontiguousarray(windows[part].T)
        )
        np.add.at(totals, owners[part], by_position.sum(axis=0).T)
    return totals / totals.sum(axis=1, keepdims=True)
