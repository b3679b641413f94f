"""T-occurrence search over an inverted index using DivideSkip (Li, Lu and Lu, 2008).

Shingles that occur in exactly the same documents share one posting list, weighted by their count.
"""

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush

import numpy as np

# The paper's coefficient for the cost trade-off between merging a list and probing it.
PROBE_COST = 0.0085
# Minimum length at which a posting list covering most documents is replaced by its complement.
COMPLEMENT_THRESHOLD = 16

WeightedList = tuple[Sequence[int], int]


def find_similar_pairs(
    sets: Sequence[np.ndarray], pair_mask: np.ndarray, percent: int
) -> np.ndarray:
    """Return a mask of the pairs in `pair_mask` with Jaccard similarity >= `percent` / 100.

    A pair matches if (100 + percent) * |A xor B| <= (100 - percent) * (|A| + |B|). Complementing a
    posting list leaves the symmetric difference unchanged, so a cluster of near duplicates is
    indexed by its few differences. The test then reduces to a minimum posting list overlap; if
    that minimum is 0 or less, the pair always matches.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    lists_by_doc, indexed_sizes = _build_inverted_index(sets, sizes)
    overlap_terms = (100 + percent) * indexed_sizes - (100 - percent) * sizes
    matches = np.zeros_like(pair_mask)
    for query in np.flatnonzero(pair_mask.any(axis=1)):
        required = -((overlap_terms[query] + overlap_terms) // (-2 * (100 + percent)))
        matches[query] = pair_mask[query] & (required <= 0)
        max_overlap = sum(weight for _, weight in lists_by_doc[query])
        candidates = np.flatnonzero(
            pair_mask[query] & (required > 0) & (required <= max_overlap)
        )
        if len(candidates):
            threshold = int(required[candidates].min())
            start_doc = int(candidates[0])
            overlaps = np.zeros(len(sets), int)
            for doc_id, overlap in divide_skip(
                lists_by_doc[query], threshold, start_doc
            ):
                overlaps[doc_id] = overlap
            matches[query, candidates] = overlaps[candidates] >= required[candidates]
    return matches


def divide_skip(
    lists: list[WeightedList], threshold: int, start_doc: int
) -> Iterator[tuple[int, int]]:
    """Yield (doc_id, overlap) for ids >= `start_doc` whose weighted overlap reaches `threshold`.

    The posting lists must be sorted longest first. The longest are excluded from the merge, up to
    a total weight below `threshold`. A match must reach the remaining weight in the short lists,
    and only those candidates are probed in the long lists.
    """
    max_long_weight = threshold / (PROBE_COST * math.log2(len(lists[0][0]) + 1) + 1)
    n_long = long_weight = 0
    while n_long < len(lists) and long_weight + lists[n_long][1] <= max_long_weight:
        long_weight += lists[n_long][1]
        n_long += 1
    long_lists = lists[:n_long][::-1]
    for doc_id, short_overlap in merge_skip(
        lists[n_long:], threshold - long_weight, start_doc
    ):
        max_overlap = short_overlap + long_weight
        for postings, weight in long_lists:
            pos = bisect_left(postings, doc_id)
            if pos == len(postings) or postings[pos] != doc_id:
                max_overlap -= weight
                if max_overlap < threshold:
                    break
        else:
            yield doc_id, max_overlap


def merge_skip(
    lists: list[WeightedList], threshold: int, start_doc: int
) -> Iterator[tuple[int, int]]:
    """Yield the same results as `divide_skip` using a heap merge (MergeSkip).

    Lists whose combined weight is below `threshold` skip ahead to the next document on the heap.
    """
    heap = []
    to_advance = range(len(lists))
    target = start_doc
    while True:
        for list_idx in to_advance:
            postings, weight = lists[list_idx]
            pos = bisect_left(postings, target)
            if pos < len(postings):
                heappush(heap, (postings[pos], weight, list_idx))
        if not heap:
            return
        doc_id, overlap, to_advance = heap[0][0], 0, []
        while heap and (heap[0][0] == doc_id or overlap + heap[0][1] < threshold):
            _, weight, list_idx = heappop(heap)
            overlap += weight
            to_advance.append(list_idx)
        if overlap >= threshold:
            yield doc_id, overlap
            target = doc_id + 1
        elif heap:
            target = heap[0][0]
        else:
            return


def _build_inverted_index(
    sets: Sequence[np.ndarray], sizes: np.ndarray
) -> tuple[list, np.ndarray]:
    """Return each document's shared posting lists (longest first) and size after complementing."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    doc_ids = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    bounds = np.flatnonzero(
        np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
    )
    spans = (
        np.stack([bounds[:-1], bounds[1:]])[:, np.diff(bounds) > 1] * doc_ids.itemsize
    )
    packed = doc_ids.tobytes()
    weights = Counter(packed[start:end] for start, end in zip(*spans.tolist()))

    lists, indexed_sizes = [], sizes.copy()
    for packed_list, weight in weights.items():
        postings = np.frombuffer(packed_list, np.int32)
        if len(postings) >= COMPLEMENT_THRESHOLD and 2 * len(postings) > len(sets):
            indexed_sizes[postings] -= weight
            postings = np.delete(np.arange(len(sets)), postings)
            indexed_sizes[postings] += weight
        if len(postings) > 1:
            lists.append((postings.tolist(), weight))
    lists_by_doc = [[] for _ in sets]
    for entry in sorted(lists, key=lambda entry: -len(entry[0])):
        for doc_id in entry[0]:
            lists_by_doc[doc_id].append(entry)
    return lists_by_doc, indexed_sizes
