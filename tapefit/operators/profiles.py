"""Build alert-frequency profiles for tickers and cluster them with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    broadcast,
    col,
    count,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)

from tapefit.functions.literals import typed_literal, create_local_dataframe
from tapefit.operators.histories import Slot, build_ticker_histories

PROFILES_PER_TASK = 50_000
MIN_TASKS = 4
MAX_CLUSTERING_ATTEMPTS = 10


def build_alert_profiles(cells: DataFrame, alerts: list[str]) -> DataFrame:
    """Build ticker profiles, where `profile[i]` is the fraction of alert days that alert i fired."""
    histories = build_ticker_histories(cells, [Slot(name) for name in alerts])
    profile_sql = f"""transform(sequence(0, {max(len(alerts) - 1, 0)}),
        slot -> size(filter(grid, day -> nanvl(day[slot], 0D) > 0)) / size(grid))"""
    return histories.selectExpr(
        "ticker", "size(grid) AS n_days", f"{profile_sql} AS profile"
    )


def euclidean_distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two profiles."""
    squared_diffs = zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def fit_k_means_centres(
    points: DataFrame, n_points: int, k: int, **kmeans_params
) -> list[list[float]]:
    """Return up to `k` cluster centres for distinct `profile` values weighted by `weight`.

    MLlib's initialisation samples each partition separately, so the points are repartitioned and
    sorted by value first to make the result deterministic.
    """
    if k < 2 or n_points <= k:
        return [point.profile for point in points.orderBy("profile").take(k)]
    sorted_points = (
        points.repartition(max(MIN_TASKS, n_points // PROFILES_PER_TASK), "profile")
        .sortWithinPartitions("profile")
        .select(array_to_vector("profile").alias("features"), "weight")
    )
    model = KMeans(k=k, weightCol="weight", **kmeans_params).fit(sorted_points)
    return [centre.tolist() for centre in model.clusterCenters()]


def cluster_tickers(
    profiles: DataFrame, n_clusters: int
) -> tuple[DataFrame, DataFrame]:
    """Group materialised profiles into non-empty k-means clusters; return assignments and means."""
    points = profiles.groupBy("profile").agg(count("*").alias("weight"))
    n_points = points.count()
    for seed in range(MAX_CLUSTERING_ATTEMPTS):
        centres = fit_k_means_centres(
            points, n_points, n_clusters, seed=seed, maxIter=300, tol=1e-5
        )
        assignments = _assign_clusters(profiles, centres)
        means = _collect_cluster_means(assignments)
        if len(means) == min(n_clusters, n_points):
            break
    else:
        raise ArithmeticError(
            f"k-means left a cluster empty {MAX_CLUSTERING_ATTEMPTS} times"
        )

    clusters = create_local_dataframe(
        profiles.sparkSession,
        [
            (row.centre, cluster_no, row.n_tickers, row.mean)
            for cluster_no, row in enumerate(means, 1)
        ],
        "centre int, cluster_no int, n_tickers bigint, mean array<double>",
    )
    distance = euclidean_distance(col("profile"), col("mean")).alias("distance")
    joined = assignments.join(broadcast(clusters), "centre")
    return joined.select("ticker", "n_days", "cluster_no", distance), clusters.drop(
        "centre"
    )


def _assign_clusters(profiles: DataFrame, centres: list[list[float]]) -> DataFrame:
    distances = transform(
        typed_literal(centres, "array<array<double>>"),
        lambda centre, index: struct(
            euclidean_distance(col("profile"), centre), index.alias("centre")
        ),
    )
    return profiles.withColumn("centre", array_min(distances)["centre"])


def _collect_cluster_means(assignments: DataFrame) -> list[Row]:
    """Collect each cluster's size and mean profile, sorted by the cluster's minimum ticker."""
    means = assignments.groupBy("centre").agg(
        F.min("ticker").alias("first_ticker"),
        count("*").alias("n_tickers"),
        vector_to_array(Summarizer.mean(array_to_vector("profile"))).alias("mean"),
    )
    return sorted(means.collect(), key=lambda cluster: cluster.first_ticker)
