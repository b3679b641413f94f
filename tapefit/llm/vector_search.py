"""Exact top-k search by inner product over a vector-approximation file (Weber et al., 1998).

The VA-file is a table of pages. Each page stores the quantisation cell of every vector component
and the value range of every cell. Scanning the cells gives lower and upper bounds on each score;
exact vectors are then scored in descending order of upper bound until the top k are final.
"""

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, pmod, size, xxhash64
from pyspark.sql.types import IntegralType

from tapefit.llm.tasks import configure_session
from tapefit.llm.vectors import is_finite, resize_columns, to_list_array, to_matrix
from tapefit.operators.ranking import get_top_n_per_group
from tapefit.session import materialise

PAGE_VECTORS = 4096
QUERY_BLOCK_BYTES = 64 << 20
QUERIES_PER_SCAN = 256


def build_approximation_file(vectors: DataFrame, n_cells: int = 64) -> DataFrame:
    """Materialise (vec_id, vector) rows as VA-file pages in the shared folder, without a shuffle.

    Integer vectors are scored exactly in 64 bits, and all others in double precision. Rows with a
    null id, a null vector, or a null or non-finite vector component are dropped.
    """
    if not 1 <= n_cells <= 256:
        raise ValueError("a cell number must fit in a byte")
    valid_vectors, element_type = _filter_valid_vectors(vectors)

    def build_pages(batches):
        for batch in batches:
            for start in range(0, len(batch), PAGE_VECTORS):
                yield _build_page(batch.slice(start, PAGE_VECTORS), n_cells)

    schema = (
        "ids array<bigint>, cells binary, lows array<double>, highs array<double>, "
        f"exact array<{element_type}>"
    )
    return materialise(valid_vectors.mapInArrow(build_pages, schema))


def search_top_k(
    pages: DataFrame,
    queries: DataFrame,
    k: int = 5,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return query_id, 1-based rank, vec_id and score of the top `k` per (vec_id, vector) query.

    Ties are broken by the smaller vec_id, and self-matches are excluded. A query with fewer than
    `k` candidates returns them all. Shorter vectors are zero-padded. Queries are validated like the
    indexed vectors and deduplicated by id, keeping the greatest vector; duplicate indexed rows are
    ranked separately. Extra columns are ignored.

    Queries are broadcast in blocks of about `block_bytes`, so pages are never shuffled.
    """
    spark = pages.sparkSession
    valid_queries, score_type = _filter_valid_vectors(queries)
    if score_type != pages.schema["exact"].dataType.elementType.simpleString():
        score_type = "double"
    unique_queries = materialise(
        valid_queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )
    n_bytes = (
        unique_queries.agg(8 * count("*") * (F.max(size("vector")) + 1)).first()[0] or 1
    )
    n_blocks = math.ceil(n_bytes / block_bytes)

    def search_block(block_id: int) -> DataFrame:
        block = unique_queries.filter(
            pmod(xxhash64("vec_id"), n_blocks) == block_id
        ).toArrow()
        broadcast_queries = spark.sparkContext.broadcast(
            (block[0].to_numpy(), to_matrix(block[1]))
        )

        def scan_partition(batches):
            yield from _scan_pages(batches, *broadcast_queries.value, k)

        candidates = pages.mapInArrow(
            scan_partition, f"query_id bigint, vec_id bigint, score {score_type}"
        )
        top_k = materialise(
            get_top_n_per_group(
                candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
            )
        )
        broadcast_queries.destroy()
        return top_k.select("query_id", "rank", "vec_id", "score")

    return functools.reduce(DataFrame.union, map(search_block, range(n_blocks)))


class Page:
    """One row of the VA-file, decoded for scanning."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        self.ids, lows, highs, exact = (
            batch[name][row].values.to_numpy()
            for name in ("ids", "lows", "highs", "exact")
        )
        self.exact = exact.reshape(len(self.ids), -1)
        self.width = self.exact.shape[1]
        cells = np.frombuffer(batch["cells"][row].as_buffer(), np.uint8).reshape(
            self.exact.shape
        )
        cell_indices = _flat_cell_indices(cells, len(lows) // self.width)
        self._middles = (lows / 2 + highs / 2)[cell_indices]
        # Pad the cell half-widths slightly to cover floating-point error in the bounds.
        self._reaches = (highs / 2 - lows / 2 + 1e-12 * (abs(lows) + abs(highs)))[
            cell_indices
        ]

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper score bounds, indexed by query and row."""
        midpoint = queries @ self._middles.T
        margin = np.abs(queries) @ self._reaches.T
        return midpoint - margin, midpoint + margin


class TopKAccumulator:
    """The running top-k matches for one query within a task, sorted by descending score."""

    def __init__(self, k: int):
        self.k = k
        self.ids = self.scores = np.zeros(0, np.int64)

    def refine(
        self, page: Page, query: np.ndarray, upper: np.ndarray, threshold: float
    ) -> None:
        """Score candidates exactly, highest upper bound first, until none can enter the top k."""
        candidates = np.flatnonzero(upper >= max(threshold, self._kth_score()))
        candidates = candidates[np.argsort(-upper[candidates])]
        step = self.k
        while len(candidates) and upper[candidates[0]] >= self._kth_score():
            rows = candidates[:step]
            candidates = candidates[step:]
            step = 2 * step
            ids = np.concatenate([self.ids, page.ids[rows]])
            scores = np.concatenate([self.scores, page.exact[rows] @ query])
            top_indices = np.lexsort([ids, -scores])[: self.k]
            self.ids, self.scores = ids[top_indices], scores[top_indices]

    def _kth_score(self) -> float:
        return self.scores[-1] if len(self.scores) == self.k else np.finfo(float).min


def _scan_pages(batches, query_ids: np.ndarray, queries: np.ndarray, k: int):
    accumulators = [TopKAccumulator(k) for _ in query_ids]
    for page in (Page(batch, row) for batch in batches for row in range(len(batch))):
        for start in range(0, len(queries), QUERIES_PER_SCAN):
            query_slice = slice(start, start + QUERIES_PER_SCAN)
            vectors = resize_columns(queries[query_slice], page.width)
            lower, upper = page.bounds(vectors)
            is_self_match = query_ids[query_slice, None] == page.ids
            lower[is_self_match] = upper[is_self_match] = -np.inf
            has_k_rows = len(page.ids) >= k
            thresholds = (
                np.partition(lower, -k)[:, -k]
                if has_k_rows
                else np.full(len(lower), -np.inf)
            )
            for acc, *refine_args in zip(
                accumulators[query_slice], vectors, upper, thresholds
            ):
                acc.refine(page, *refine_args)
    counts = [len(acc.ids) for acc in accumulators]
    if any(counts):
        yield pa.record_batch(
            {
                "query_id": np.repeat(query_ids, counts),
                "vec_id": np.concatenate([acc.ids for acc in accumulators]),
                "score": np.concatenate([acc.scores for acc in accumulators]),
            }
        )


def _build_page(rows: pa.RecordBatch, n_cells: int) -> pa.RecordBatch:
    """Quantise each dimension into equal-frequency cells, each bounded by its min and max value."""
    exact = to_matrix(rows["vector"])
    cells = (exact.argsort(axis=0).argsort(axis=0) * n_cells // len(exact)).astype(
        np.uint8
    )
    cell_indices = _flat_cell_indices(cells, n_cells).ravel()
    values = exact.ravel().astype(float)
    lows, highs = np.zeros((2, exact.shape[1] * n_cells))
    lows[cell_indices] = highs[cell_indices] = values
    np.minimum.at(lows, cell_indices, values)
    np.maximum.at(highs, cell_indices, values)
    ids, lows, highs, exact = (
        to_list_array(array.reshape(1, -1))
        for array in (rows["vec_id"].to_numpy(), lows, highs, exact)
    )
    return pa.record_batch(
        {
            "ids": ids,
            "cells": [cells.tobytes()],
            "lows": lows,
            "highs": highs,
            "exact": exact,
        }
    )


def _flat_cell_indices(cells: np.ndarray, n_cells: int) -> np.ndarray:
    return cells + np.arange(cells.shape[1]) * n_cells


def _filter_valid_vectors(vectors: DataFrame) -> tuple[DataFrame, str]:
    configure_session(vectors.sparkSession)
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    element_type = "bigint" if is_integral else "double"
    typed = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast(f"array<{element_type}>")
    )
    return typed.filter(col("vec_id").isNotNull() & is_finite("vector")), element_type
