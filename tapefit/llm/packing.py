"""Pack tokenised documents into as few fixed-size sequences as possible.

Only documents longer than a sequence are split. Spark computes a histogram of piece lengths, one
packing plan for the whole corpus is built from it, and pieces are assigned to slots by rank.
"""

import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
)
from tokenizers import Tokenizer

from tapefit.functions.literals import create_local_dataframe
from tapefit.llm.packing_plan import plan_packing
from tapefit.llm.tasks import with_batch_columns, configure_session, text_bytes
from tapefit.llm.words import ID_BYTES, WordEncoder, pack_spans
from tapefit.operators.ranking import add_global_row_number
from tapefit.session import materialise

_SEPARATOR = b" \x01 "
# Embeds every ASCII character in a word, to test whether a tokenizer encodes words independently.
_PROBE = b"".join(b"It%cs  is " % code for code in range(128))
_PLAN_SCHEMA = (
    "length bigint, first_rank bigint, last_rank bigint, first_sequence bigint, "
    "per_sequence bigint, first_offset bigint"
)


def tokenise_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenise each full text, append `eos_token_id`, and split into pieces of up to `capacity` ids.

    Returns doc_id, piece (0-based), start (token offset in the document), length, and ids as
    little-endian unsigned 32-bit integers. Special token strings are treated as ordinary text. A
    null or empty text produces only the EOS token. Duplicate rows and rows with a null id are
    processed like any other; extra columns are ignored.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    piece_bytes = capacity * ID_BYTES

    def make_batch_fn():
        # Spark already runs one task per core, so disable the tokenizer's own threads.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = make_text_encoder(tokenizer_json.value)
        eos_bytes = eos_token_id.to_bytes(ID_BYTES, "little")

        def encode_and_split(texts: pa.Array):
            encoded = (ids + eos_bytes for ids in encode(texts))
            return (
                [
                    [ids[i : i + piece_bytes] for i in range(0, len(ids), piece_bytes)]
                    for ids in encoded
                ],
            )

        return encode_and_split

    texts = docs.select("doc_id", "text")
    pieces = with_batch_columns(
        texts, text_bytes("text"), "pieces array<binary>", make_batch_fn
    )
    return pieces.select("doc_id", posexplode("pieces").alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (col("piece").cast("bigint") * capacity).alias("start"),
        expr(f"length(ids) div {ID_BYTES}").alias("length"),
        "ids",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    n_groups: int = 256,
    small_share: float = 0.3,
) -> DataFrame:
    """Add `sequence_id` and `offset` (contiguous from 0) to rows with doc_id, piece and length.

    More groups reduce rounding waste but take longer to plan. Pieces of equal length are assigned
    in (doc_id, piece) order, and each duplicate row gets its own slot. Other columns are preserved;
    existing columns with the output names are replaced. Empty input returns an empty result. Raises
    ValueError if a length is null or outside the range 1 to `capacity`.
    """
    spark = pieces.sparkSession
    configure_session(spark)
    materialised = materialise(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            col("length").cast("bigint"),
            monotonically_increasing_id().alias("row_no"),
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialised.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    plan_rows, last_rank = [], 0
    for run in sorted(plan_packing(histogram, capacity, n_groups, small_share)):
        first_rank = last_rank + 1
        last_rank = last_rank + run.n_sequences * run.per_sequence
        plan_rows.append(
            (
                run.length,
                first_rank,
                last_rank,
                run.first_sequence,
                run.per_sequence,
                run.offset,
            )
        )
    plan = broadcast(create_local_dataframe(spark, plan_rows, _PLAN_SCHEMA))

    # The row_no tiebreaker spreads identical rows across the sort's range partitions to avoid skew.
    ranked = add_global_row_number(
        materialised, ["length", "row.doc_id", "row.piece", "row_no"], "rank"
    )
    return (
        ranked.join(plan, "length")
        .filter(col("rank").between(col("first_rank"), col("last_rank")))
        .select(
            "row.*",
            expr("first_sequence + (rank - first_rank) div per_sequence").alias(
                "sequence_id"
            ),
            expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and its pieces' ordered `doc_ids` and `offsets`."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def make_text_encoder(tokenizer_json: str) -> Callable[[pa.Array], list[bytes]]:
    """Return a function that encodes a batch of UTF-8 texts as packed token ids.

    A tokenizer that drops whitespace and splits on punctuation encodes words independently, so only
    uncached words are passed to it, joined by a separator into one call. Other tokenizers encode
    each text in full.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: bytes) -> np.ndarray:
        texts = [text.decode(errors="replace")]
        return np.array(
            tokenizer.encode_batch_fast(texts, add_special_tokens=False)[0].ids, "<u4"
        )

    def encode_each(texts: Sequence[bytes]) -> list[bytes]:
        return [encode(text).tobytes() for text in texts]

    def encode_word_batch(words: Sequence[bytes]) -> list[bytes]:
        ids = encode(_SEPARATOR.join(words))
        boundaries = np.flatnonzero(ids == separator_ids[0])
        if len(boundaries) != len(words) - 1:
            return encode_each(words)
        return pack_spans(
            ids, np.append(0, boundaries + 1), np.append(boundaries, len(ids))
        )

    separator_ids = encode(_SEPARATOR)
    word_encoder = WordEncoder(encode_word_batch)
    if (
        len(separator_ids) == 1
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and word_encoder.encode_texts(pa.array([_PROBE])).to_pylist()
        == encode_each([_PROBE])
    ):
        return lambda texts: word_encoder.encode_texts(texts).to_pylist()
    return lambda texts: encode_each(texts.to_pylist())
