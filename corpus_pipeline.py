"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the previous stage's output. Results are
materialised as Parquet in the shared folder, so losing an executor doesn't rerun earlier stages.
Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tapefit.llm import queries
from tapefit.llm.jaccard_join import drop_near_duplicates
from tapefit.llm.language_id import UNDETERMINED, identify_languages
from tapefit.llm.quality import score_quality
from tapefit.session import materialise

# Set below 0.5 to keep documents that mix two known languages.
MIN_LANGUAGE_SCORE = 0.35


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    Rows are not dropped for a null id or label. Duplicate rows and extra columns are preserved.
    """
    identified = identify_languages(
        _wrap_rows(docs), queries.train_language_model(docs)
    )
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    return identified.filter(is_known).select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, blank, or rated low quality by nearest-neighbour vote.

    Rows are not dropped for a null id. Duplicate rows and extra columns are preserved.
    """
    scored = score_quality(_wrap_rows(docs), queries.train_quality_model(docs, sf_dir))
    return scored.filter(col("score") >= queries.MIN_QUALITY).select("row.*")


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster and deduplicate repeated rows.

    Documents with no words never match and are kept. Extra columns are preserved.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its sequence position. Null text counts as empty."""
    return queries.build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_each_class),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the text and nest the full row in a struct to avoid clashes with operator columns."""
    return docs.select("text", struct("*").alias("row"))
