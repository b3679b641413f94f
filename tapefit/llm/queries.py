"""Queries that run each corpus operator on its table in a data folder, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, floor, length, lit, sha2, transform

from tapefit.llm.byte_bpe import decode_ids, encode_texts, read_ranks
from tapefit.llm.embedding_duplicates import cluster_embeddings
from tapefit.llm.jaccard_join import cluster_by_jaccard
from tapefit.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from tapefit.llm.packing import tokenise_and_chunk, pack_pieces
from tapefit.llm.quality import QualityModel, fit_quality_model, score_quality
from tapefit.llm.resharding import file_layout, read_shards, reshard
from tapefit.llm.tasks import configure_session, text_bytes, get_tokenizer_path
from tapefit.llm.token_counts import count_tokens
from tapefit.llm.url_filter import apply_url_rules
from tapefit.llm.vector_search import build_approximation_file, search_top_k
from tapefit.llm.vectors import is_finite
from tapefit.session import create_scratch_folder

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"

MIN_QUALITY = 0.7
N_SHARDS = 40
ROW_OVERHEAD_BYTES = 16
URL_RULES = """
    VALUES ('net', '/', 'block'),
           ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow') AS rules(host, path, verdict)
"""


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label, at cosine similarity >= 0.98."""
    return cluster_embeddings(read_table(spark, folder, "embeddings"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    ranks = read_ranks(get_tokenizer_path(BYTE_VOCABULARY))
    encoded = encode_texts(read_table(spark, folder, "documents"), ranks)
    return decode_ids(encoded, ranks).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with its language and source as grouping keys."""
    token_counts = count_tokens(
        read_table(spark, folder, "documents"), get_tokenizer_path(PIECE_VOCABULARY)
    )
    return token_counts.select("doc_id", "n_tokens", "lang", "source")


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five other embeddings by inner product for each id that is a multiple of 50.

    Embeddings are quantised in steps of 1/256.
    """
    embeddings = read_table(spark, folder, "embeddings").filter(is_finite("embedding"))
    quantised = transform("embedding", lambda x: floor(x.cast("double") * 256))
    vectors = embeddings.select("vec_id", quantised.alias("vector"))
    return search_top_k(
        build_approximation_file(vectors), vectors.filter("vec_id % 50 = 0")
    )


def shingle_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 over five-word shingles."""
    return cluster_by_jaccard(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the holdout set."""
    docs = read_table(spark, folder, "documents")
    return score_quality(docs, train_quality_model(docs, folder)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk after packing into 2048-token sequences."""
    return build_packing_manifest(read_table(spark, folder, "documents"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page is allowed or blocked, based on its own URL or an alias."""
    return apply_url_rules(read_table(spark, folder, "pages"), spark.sql(URL_RULES))


def balanced_document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Reshard the document files into 40 equal shards and return each document's placement."""
    row_size = length(text_bytes("text")).cast("bigint") + ROW_OVERHEAD_BYTES
    old_layout = file_layout(read_table(spark, folder, "documents"))
    new_layout = reshard(
        spark,
        old_layout,
        N_SHARDS,
        f"{create_scratch_folder(spark)}/shards",
        row_size,
        text_bytes("text"),
    )
    return read_shards(spark, new_layout).select(
        "doc_id",
        row_size.alias("size"),
        crc32(text_bytes("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    docs = read_table(spark, folder, "documents")
    predictions = identify_languages(docs, train_language_model(docs))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Configure the session and read `<name>.parquet` from a data folder."""
    configure_session(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set; false if its id is null."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train the language identification model, excluding the holdout set."""
    return fit_language_model(docs.filter(~is_held_out()))


def train_quality_model(docs: DataFrame, folder: str) -> QualityModel:
    """Train the quality model on the folder's labels, excluding the holdout set."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return fit_quality_model(docs, labels.filter(~is_held_out()))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the packed position of each document chunk, with a checksum instead of token ids."""
    chunks = tokenise_and_chunk(docs, get_tokenizer_path(WORD_VOCABULARY))
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))
