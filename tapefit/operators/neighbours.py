"""Find each ticker's nearest peers by profile using nearest-neighbour descent (Dong et al., 2011).

NN-descent assumes that a neighbour of a neighbour is likely also a neighbour. Each iteration
compares profiles within small candidate groups (a profile's current neighbours, plus random
buckets) and keeps the nearest. The cost per profile of an iteration is independent of dataset size.
The search stops once a sample reaches the target recall, and enlarges the groups if recall stalls.
"""

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    dense_rank,
    expr,
    lit,
    pmod,
    xxhash64,
)

from tapefit.functions.literals import create_local_dataframe
from tapefit.operators.per_model import apply_solver_per_model
from tapefit.operators.ranking import get_top_n_per_group
from tapefit.session import RollingCheckpoint, materialise

DEFAULT_RECALL = 0.98
SAMPLE_SIZE = 256
# Number of neighbours each profile keeps per requested peer during the search.
NEIGHBOURS_PER_PEER = 3
# Approximate number of profiles per tile when comparing the sample against all profiles.
TILE_SIZE = 1024

_LINK_SCHEMA = "point string, peer string, distance double"
# NumPy dtypes of packed profile entries, keyed by item size in bytes.
_ENTRY_TYPES = {1: np.dtype("u1"), 2: np.dtype("<u2"), 8: np.dtype("<f8")}


def find_nearest_peers(
    profiles: DataFrame, n_peers: int, recall: float = DEFAULT_RECALL
) -> DataFrame:
    """Return (ticker, peer_rank, peer, distance) rows from stored profiles, breaking ties by name.

    Tickers with identical profiles are deduplicated into one point, and only the first few can be
    selected as peers, so large groups of duplicates don't increase the search cost.
    """
    if n_peers < 1 or not 0 < recall <= 1:
        raise ValueError(
            "ask for at least one peer, and for a recall above 0 and up to 1"
        )
    n_days = col("n_days") if "n_days" in profiles.columns else lit(1)
    profiles = profiles.select("ticker", "profile", n_days.alias("n_days"))
    distinct_profiles = (
        get_top_n_per_group(profiles, ["profile"], ["ticker"], n_peers + 1, "copy_no")
        .groupBy("profile")
        .agg(
            F.min("ticker").alias("point"),
            collect_list("ticker").alias("tickers"),
            F.min("n_days").alias("n_days"),
        )
    )

    def pack(profile, n_days):
        yield {"packed": _pack_profile(profile, n_days or 1)}

    points = materialise(
        apply_solver_per_model(
            distinct_profiles, pack, ["profile", "n_days"], "packed binary"
        )
    )
    packed_points = points.selectExpr("point", "packed AS profile")
    links = _run_nn_descent(packed_points, n_peers, recall).filter(
        col("position") <= n_peers
    )
    peer_candidates = (
        links.drop("position")
        .union(points.selectExpr("point", "point AS peer", "0D AS distance"))
        .join(points.selectExpr("point AS peer", "explode(tickers) AS name"), "peer")
        .groupBy("point")
        .agg(expr("sort_array(collect_list((distance, name))) AS nearest"))
        .join(points, "point")
    )
    top_peers_sql = f"slice(filter(nearest, near -> near.name != ticker), 1, {n_peers})"
    return (
        profiles.join(peer_candidates, "profile")
        .selectExpr("ticker", f"posexplode({top_peers_sql})")
        .selectExpr(
            "ticker", "pos + 1 AS peer_rank", "col.name AS peer", "col.distance"
        )
    )


def _pack_profile(profile: np.ndarray, n_days: int) -> bytes:
    """Serialise a profile compactly, since every iteration shuffles it to dozens of groups.

    Values are encoded as integer counts out of `n_days` if that is lossless, otherwise as doubles.
    """
    counts = np.rint(profile * n_days).clip(0, 2**16 - 1)
    item_size = 1 if counts.max(initial=0) < 2**8 else 2
    if not np.array_equal(counts / n_days, profile):
        counts, n_days, item_size = profile, 1, 8
    return (
        bytes([item_size])
        + n_days.to_bytes(4)
        + counts.astype(_ENTRY_TYPES[item_size]).tobytes()
    )


def _unpack_profiles(profiles: Sequence[bytes]) -> np.ndarray:
    """Deserialise packed profiles into a matrix with one row per profile."""
    counts = np.array(
        [np.frombuffer(packed, _ENTRY_TYPES[packed[0]], -1, 5) for packed in profiles],
        float,
    )
    return counts / np.array([[int.from_bytes(packed[1:5])] for packed in profiles])


def _run_nn_descent(points: DataFrame, n_peers: int, recall: float) -> DataFrame:
    """Return links from each point to its approximate nearest neighbours, ranked by `position`."""
    n_points = points.count()
    exact_links = _exact_links_for_sample(points, n_points, n_peers)
    n_required = recall * exact_links.count()
    links = create_local_dataframe(
        points.sparkSession, [], f"{_LINK_SCHEMA}, position int"
    )
    k = NEIGHBOURS_PER_PEER * n_peers
    n_found = 0
    checkpoint = RollingCheckpoint()
    for iteration in itertools.count():
        groups = _build_candidate_groups(
            points, links, k, math.ceil(n_points / (2 * k)), iteration
        )
        links = checkpoint(
            _keep_nearest_links(
                links.drop("position").union(_compare_within_groups(groups, k)), k
            )
        )
        n_previous = n_found
        n_found = exact_links.join(links, ["point", "peer"]).count()
        if n_found >= n_required:
            return links
        # From a random start, it takes about log(n_points) iterations to find any true neighbours.
        if (
            k**iteration > n_points
            and n_found - n_previous <= min(n_found, n_required - n_found) / 2
        ):
            k += k // 2


def _build_candidate_groups(
    points: DataFrame, links: DataFrame, k: int, n_buckets: int, iteration: int
) -> DataFrame:
    """Return one row per group: each point's forward and reverse neighbours, plus random buckets.

    A member's radius is the distance to its k-th neighbour, an upper bound for new neighbours.
    """
    reverse_links = _keep_nearest_links(
        links.selectExpr("peer AS point", "point AS peer", "distance"), k
    )
    neighbours = (
        links.union(reverse_links)
        .selectExpr("point AS centre", "peer AS point")
        .distinct()
    )
    random_bucket = pmod(xxhash64("point", lit(iteration)), lit(max(n_buckets, 1)))
    members = neighbours.unionByName(
        points.select(random_bucket.alias("draw"), "point"), allowMissingColumns=True
    )
    radii = links.filter(col("position") == k).selectExpr("point", "distance AS radius")
    points_with_radius = points.join(radii, "point", "left").fillna(
        {"radius": math.inf}
    )
    return (
        members.join(points_with_radius, "point")
        .groupBy("centre", "draw")
        .agg(expr("collect_list((point, profile, radius)) AS members"))
        .select("members.point", "members.profile", "members.radius")
    )


def _compare_within_groups(groups: DataFrame, k: int) -> DataFrame:
    def find_group_links(names, profiles, radii):
        profiles = _unpack_profiles(profiles)
        return _find_links_within_radius(names, profiles, radii, names, profiles, k)

    packed_groups = groups.toDF("names", "profiles", "radii")
    return apply_solver_per_model(
        packed_groups, find_group_links, packed_groups.columns, _LINK_SCHEMA
    ).drop(*packed_groups.columns)


def _exact_links_for_sample(
    points: DataFrame, n_points: int, n_peers: int
) -> DataFrame:
    """Compute the exact nearest-neighbour links of a fixed-size sample by brute force."""
    sample = points.orderBy(xxhash64("point")).take(SAMPLE_SIZE)
    query_points = [row.point for row in sample]
    query_profiles = _unpack_profiles([row.profile for row in sample])

    def find_tile_links(names, profiles):
        radii = np.full(len(query_points), np.inf)
        return _find_links_within_radius(
            query_points,
            query_profiles,
            radii,
            names,
            _unpack_profiles(profiles),
            n_peers,
        )

    tiles = (
        points.groupBy(pmod(xxhash64("point"), lit(n_points // TILE_SIZE + 1)))
        .agg(expr("collect_list((point, profile)) AS tile"))
        .selectExpr("tile.point AS names", "tile.profile AS profiles")
    )
    candidate_links = apply_solver_per_model(
        tiles, find_tile_links, tiles.columns, _LINK_SCHEMA
    ).drop(*tiles.columns)
    return materialise(
        _keep_nearest_links(candidate_links, n_peers).select("point", "peer")
    )


def _keep_nearest_links(links: DataFrame, k: int) -> DataFrame:
    """Keep each point's `k` nearest distinct links. Spark prunes them before the only shuffle."""
    position = dense_rank().over(
        Window.partitionBy("point").orderBy("distance", "peer")
    )
    return (
        links.withColumn("position", position).filter(col("position") <= k).distinct()
    )


def _find_links_within_radius(
    points: Sequence[str],
    profiles: np.ndarray,
    radii: np.ndarray,
    peers: Sequence[str],
    peer_profiles: np.ndarray,
    k: int,
) -> Iterator[tuple]:
    """Yield each point's `k` nearest peers within its radius, including ties and excluding itself.

    A single matrix product selects the candidates; exact distances are computed only for those.
    """
    point_sq_norms = (profiles**2).sum(axis=1)
    peer_sq_norms = (peer_profiles**2).sum(axis=1)
    approx_sq_distances = (
        point_sq_norms[:, None] + peer_sq_norms - 2 * profiles @ peer_profiles.T
    )
    kth = min(k, len(peers) - 1)
    cutoffs = np.minimum(
        np.partition(approx_sq_distances, kth, axis=1)[:, kth], radii**2
    )
    rows, columns = np.nonzero(approx_sq_distances <= cutoffs[:, None] + 1e-9)
    distances = np.sqrt(((profiles[rows] - peer_profiles[columns]) ** 2).sum(axis=1))
    for row, column, distance in zip(
        rows.tolist(), columns.tolist(), distances.tolist()
    ):
        if points[row] != peers[column]:
            yield points[row], peers[column], distance
