"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Candidates are generated by prefix filtering: under any fixed ordering, two similar sets must
overlap in roughly the first third of their shingles, so only those prefixes are shuffled. The
candidates' full sets are then indexed and searched tile by tile. Rare shingles are ordered first,
which affects performance but never the result.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, sha2, struct, when

from tapefit.llm.divide_skip import find_similar_pairs
from tapefit.llm.linking import cluster_by_similarity
from tapefit.llm.shingles import shingle_sets
from tapefit.llm.tasks import configure_session, text_bytes
from tapefit.operators.ranking import get_top_n_per_group
from tapefit.session import materialise

MAX_COMMON_SHINGLES = 1 << 19
# Extending each prefix by this percentage of the set raises the required overlap by the same
# amount, which prunes most documents that only share a line or a passage with others.
EXTRA_PERCENT = 5


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold_pct: int = 75,
    chunk_items: int = 1024,
) -> DataFrame:
    """Cluster (doc_id, text) rows, returning doc_id, n_shingles, component_id and n_links.

    Text is lower-cased (A-Z only) and split on ASCII whitespace. Each text becomes a set of
    shingles of `shingle_size` words, or a single shingle if it has fewer words. Shingles are
    compared by length and a 56-bit hash. Documents match if their Jaccard similarity is at least
    `threshold_pct` percent. `n_links` is a document's match count, and `component_id` is the
    minimum id in its connected component.

    Null or blank texts have no shingles or matches, and long texts are never truncated. A row with
    a null id never matches and has a null component. Rows with the same id are treated as one
    document, whose text is selected by hash, but each produces an output row. Extra columns are
    ignored, and empty input returns an empty result.
    """
    if shingle_size < 1 or not 0 < threshold_pct <= 100:
        raise ValueError("words must be at least 1, and percent from 1 to 100")
    spark = docs.sparkSession
    configure_session(spark)
    texts = docs.select(col("doc_id").cast("bigint"), text_bytes("text")).toDF(
        "id", "item"
    )
    common_shingles = spark.sparkContext.broadcast(
        _find_common_shingles(texts, shingle_size)
    )
    extra_pct = min(EXTRA_PERCENT, threshold_pct - 1)

    def compute_batch_signatures(batch: pa.Array):
        sets = shingle_sets(batch, shingle_size)
        sizes = np.array([len(shingles) for shingles in sets])
        prefix_lengths = sizes * (100 - threshold_pct + extra_pct) // 100 + 1
        prefixes = [
            _sort_by_frequency(shingles, *common_shingles.value)[:n]
            for shingles, n in zip(sets, prefix_lengths)
        ]
        return (
            sizes,
            list(map(xxhash.xxh3_128_digest, sets)),
            prefixes,
            sizes * extra_pct // 100 + 1,
        )

    def verify_candidates(tile: pa.Table, candidates: np.ndarray) -> np.ndarray:
        return find_similar_pairs(
            shingle_sets(tile["item"], shingle_size), candidates, threshold_pct
        )

    return cluster_by_similarity(
        texts, compute_batch_signatures, verify_candidates, chunk_items
    ).selectExpr("id AS doc_id", "size AS n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, threshold_pct: int = 75
) -> DataFrame:
    """Keep the document with the minimum id in each cluster, preserving all columns.

    Rows with the same id are deduplicated to one, and rows with a null id are deduplicated by text.
    Only those rows are grouped; the rest just go through an anti-join with a materialised id list.
    """
    clusters = cluster_by_jaccard(docs, shingle_size, threshold_pct)
    is_representative = col("doc_id") == col("component_id")
    row_counts = clusters.filter(is_representative).groupBy("doc_id").count()
    duplicate_ids = materialise(row_counts.filter(col("count") > 1).select("doc_id"))
    excluded_ids = materialise(
        clusters.filter(~is_representative).select("doc_id").union(duplicate_ids)
    )

    rows = docs.select(col("doc_id").cast("bigint"), struct("*").alias("row"))
    has_null_id = col("doc_id").isNull()
    unique_rows = rows.filter(~has_null_id).join(excluded_ids, "doc_id", "left_anti")
    rows_to_dedup = rows.join(duplicate_ids, "doc_id", "left_semi").union(
        rows.filter(has_null_id)
    )
    rows_to_dedup = rows_to_dedup.withColumn(
        "nameless", when(has_null_id, sha2("row.text", 256))
    )
    deduplicated = get_top_n_per_group(
        rows_to_dedup, ["doc_id", "nameless"], ["row.text"], 1, "copy_no"
    )
    return unique_rows.select("row").union(deduplicated.select("row")).select("row.*")


def _find_common_shingles(
    texts: DataFrame, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles repeated most within batches, sorted by value, and their repeat counts."""

    def count_repeats(batches):
        for batch in batches:
            shingles = np.sort(
                np.concatenate(shingle_sets(batch["item"].unique(), shingle_size))
            )
            repeat_counts = np.unique(
                shingles[1:][shingles[1:] == shingles[:-1]], return_counts=True
            )
            yield pa.record_batch(list(repeat_counts), ["shingle", "repeats"])

    top_shingles = (
        texts.select("item")
        .mapInArrow(count_repeats, "shingle bigint, repeats bigint")
        .groupBy("shingle")
        .agg(F.sum("repeats").alias("repeats"))
        .filter(col("repeats") > 1)
        .orderBy(desc("repeats"), "shingle")
        .limit(MAX_COMMON_SHINGLES)
    )
    table = materialise(top_shingles).toArrow().sort_by("shingle")
    # Append a sentinel larger than any shingle so lookups need no bounds check.
    return np.append(table["shingle"], np.iinfo(np.int64).max), np.append(
        table["repeats"], 0
    )


def _sort_by_frequency(
    shingles: np.ndarray, common_shingles: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    idx = np.searchsorted(common_shingles, shingles)
    return shingles[
        np.argsort(
            np.where(common_shingles[idx] == shingles, counts[idx], 0), kind="stable"
        )
    ]
