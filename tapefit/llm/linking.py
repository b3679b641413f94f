"""Cluster near duplicates by signature without materialising a list of pairs.

Similar items share a signature. Items with the same signature go to a *bucket* (the `cell` column)
keyed by their minimum id, so items that share many signatures are still shuffled only once, and an
item that shares none goes to no bucket. Exact duplicates are collapsed to one representative. Large
buckets are split into chunks, and each pair of chunks is a *tile*: a task of bounded size. Two
items are compared only in their lowest common bucket. Each tile emits per-item link counts and a
spanning forest, which distributed connected components merges into clusters.

Aggregates are materialised before being joined back, since Spark cannot split skewed keys otherwise.
"""

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from tapefit.llm.components import connected_components
from tapefit.llm.tasks import BatchFunction, with_batch_columns, materialise_result
from tapefit.session import materialise

# Per item: element count, digest for detecting exact duplicates, signatures, and the minimum number
# of signatures it shares with any matching item.
SIGNATURE_SCHEMA = (
    "size bigint, digest binary, signatures array<bigint>, min_shared bigint"
)
# Target number of elements per chunk, summed over its items.
CHUNK_SIZE = 1 << 19

# Takes a tile's rows and an upper triangular mask of candidate pairs; returns a mask of matches.
Comparison = Callable[[pa.Table, np.ndarray], np.ndarray]


def cluster_by_similarity(
    items: DataFrame,
    signature_fn: BatchFunction,
    compare_fn: Comparison,
    chunk_items: int,
) -> DataFrame:
    """Cluster (id, item) rows, returning id, size, n_links and component_id for each row.

    `component_id` is the minimum id in the connected component. `signature_fn` returns the
    `SIGNATURE_SCHEMA` columns for a batch of items. Items match if their digests are equal or
    `compare_fn` accepts the pair. Items with size 0 or a null id never match. Among rows with the
    same id, the one with the greatest digest is used.
    """
    items = items.withColumn("version", xxhash64("item"))

    def summarise(tile: pa.Table) -> pa.Table:
        return _summarise_tile(tile, compare_fn)

    def build() -> DataFrame:
        signatures = materialise(
            with_batch_columns(
                items, col("item"), SIGNATURE_SCHEMA, lambda: signature_fn
            ).drop("item")
        )
        details = F.max(struct("digest", "version", "size", "min_shared")).alias(
            "details"
        )
        members = (
            signatures.filter("id IS NOT NULL AND size > 0").groupBy("id").agg(details)
        )
        members = materialise(members.select("id", "details.*"))
        representatives = materialise(
            members.groupBy("digest")
            .agg(
                F.min(struct(*members.columns)).alias("first"),
                count("*").alias("copies"),
            )
            .select("first.*", "copies")
        )
        assignments = materialise_result(
            items.sparkSession,
            lambda: _assign_buckets(signatures, representatives, chunk_items),
        )
        tile_results = materialise(
            _replicate_to_tiles(items, assignments)
            .groupBy("cell", "low", "high")
            .applyInArrow(summarise, "id bigint, n_links bigint, root bigint")
        )
        clusters = members.join(
            materialise(_build_clusters(representatives, tile_results)), "digest"
        )
        return signatures.join(
            clusters.select("id", "n_links", "component_id"), "id", "left"
        ).select(
            "id",
            "size",
            zeroifnull("n_links").alias("n_links"),
            coalesce("component_id", "id").alias("component_id"),
        )

    return materialise_result(items.sparkSession, build)


def _assign_buckets(
    signatures: DataFrame, representatives: DataFrame, chunk_items: int
) -> DataFrame:
    """Return representatives that share a bucket, with their buckets and chunk counts in `seats`.

    An item has at most one bucket per signature. The buckets holding the fewest of its signatures
    are pruned while their cumulative count is below half of `min_shared`, which still leaves any
    two matching items a common bucket.
    """
    # Materialise, or both uses of the postings would shuffle all signatures for this join.
    # A hash join avoids sorting them.
    rep_signatures = signatures.join(
        representatives.hint("shuffle_hash"), ["id", "version"], "left_semi"
    )
    rep_signatures = materialise(rep_signatures.select("id", "signatures"))
    postings = rep_signatures.select("id", explode("signatures").alias("signature"))
    shared_signatures = materialise(
        postings.groupBy("signature")
        .agg(F.min("id").alias("cell"), F.max("id").alias("last"))
        .filter(col("cell") != col("last"))
    )
    item_window = Window.partitionBy("id")
    bucket_members = materialise(
        postings.join(shared_signatures, "signature")
        .groupBy("id", "cell")
        .count()
        .join(representatives, "id")
        .withColumn("n_shared", F.sum("count").over(item_window))
        .withColumn(
            "n_up_to", F.sum("count").over(item_window.orderBy("count", "cell"))
        )
        .filter("n_shared >= min_shared AND 2 * n_up_to >= min_shared")
        .select("id", "version", "size", "copies", "cell")
    )
    n_items = count("*")
    target_chunks = ceil(greatest(n_items / chunk_items, F.sum("size") / CHUNK_SIZE))
    buckets = bucket_members.groupBy("cell").agg(
        n_items.alias("n_items"), least(target_chunks, n_items).alias("n_chunks")
    )
    return (
        bucket_members.join(materialise(buckets.filter("n_items > 1")), "cell")
        .groupBy("id", "version", "copies")
        .agg(collect_list(struct("cell", "n_chunks")).alias("seats"))
    )


def _replicate_to_tiles(items: DataFrame, assignments: DataFrame) -> DataFrame:
    """Replicate each item to every tile that includes its chunk, in each of its buckets.

    A hash join avoids sorting the items, most of which have no bucket.
    """
    return (
        items.join(assignments.hint("shuffle_hash"), ["id", "version"])
        .dropDuplicates(["id", "version"])
        .select(
            "id", "copies", "item", col("seats.cell").alias("cells"), inline("seats")
        )
        .withColumn("chunk", pmod(xxhash64("id"), "n_chunks"))
        .withColumn("facing", explode(sequence(lit(0), col("n_chunks") - 1)))
        .withColumns(
            {"low": least("chunk", "facing"), "high": greatest("chunk", "facing")}
        )
        .select("cell", "low", "high", "chunk", "id", "copies", "cells", "item")
    )


def _build_clusters(representatives: DataFrame, tile_results: DataFrame) -> DataFrame:
    """Return (digest, n_links, component_id) for representatives with an exact or near duplicate."""
    components = connected_components(tile_results.select("id", "root")).toDF(
        "id", "root"
    )
    return (
        representatives.select("id", "digest", (col("copies") - 1).alias("n_links"))
        .unionByName(tile_results, allowMissingColumns=True)
        .unionByName(components, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.max("digest").alias("digest"),
            F.sum("n_links").alias("n_links"),
            least(F.min("root"), "id").alias("component_id"),
        )
        .filter("n_links > 0")
        .drop("id")
    )


def _summarise_tile(tile: pa.Table, compare_fn: Comparison) -> pa.Table:
    tile = tile.sort_by([("chunk", "ascending"), ("id", "ascending")])
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    adjacency = _candidate_pairs(tile)
    if adjacency.any():
        adjacency &= compare_fn(tile, adjacency)
    adjacency |= adjacency.T
    matched_rows = np.flatnonzero(adjacency.any(axis=1))
    n_links = np.array([copies[adjacency[row]].sum() for row in matched_rows], np.int64)
    roots = _find_local_roots(adjacency, matched_rows[np.argsort(ids[matched_rows])])
    return pa.table(
        {"id": ids[matched_rows], "n_links": n_links, "root": ids[roots[matched_rows]]}
    )


def _candidate_pairs(tile: pa.Table) -> np.ndarray:
    """Return a mask of pairs unique to this tile: across its two chunks, and in no lower bucket."""
    chunks = tile["chunk"].to_numpy()
    bucket = tile["cell"][0].as_py()
    order = np.arange(len(tile)) if tile["low"][0] == tile["high"][0] else chunks
    pairs = order[:, None] < order
    rows_by_lower_bucket = defaultdict(list)
    for row, buckets in enumerate(tile["cells"].to_pylist()):
        for other_bucket in buckets:
            if other_bucket < bucket:
                rows_by_lower_bucket[other_bucket].append(row)
    for rows in rows_by_lower_bucket.values():
        if len(rows) > 1:
            pairs[np.ix_(rows, rows)] = False
    return pairs


def _find_local_roots(adjacency: np.ndarray, start_nodes: np.ndarray) -> np.ndarray:
    """Label each row with the first of `start_nodes` connected to it, by breadth-first search."""
    roots = np.full(len(adjacency), -1)
    for start in start_nodes:
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
