"""Exploratory analysis of fields and tickers, used to refine the catalog and the watchlists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, inline

from tapefit.functions.literals import typed_literal
from tapefit.operators import field_statistics
from tapefit.operators.neighbours import DEFAULT_RECALL, find_nearest_peers
from tapefit.operators.observations import as_cells, daily_cells
from tapefit.operators.profiles import build_alert_profiles, cluster_tickers
from tapefit.plans.stages import load_valid_observations
from tapefit.session import materialise
from tapefit.sources.inputs import DataSource, Inputs
from tapefit.sources.outputs import OutputFolder


def alert_filter_correlations(spark: SparkSession, data: DataSource) -> DataFrame:
    """Correlate every input with every target per ticker, to find candidates for the catalog."""
    roles = Inputs.of(spark, data).roles()
    return field_statistics.input_target_correlations(
        as_cells(_load_observations(spark, data)), roles
    )


def field_month_drift(spark: SparkSession, data: DataSource) -> DataFrame:
    """Track each ticker's field means by month, to detect when a model's scaling is stale."""
    return field_statistics.monthly_drift(daily_cells(_load_observations(spark, data)))


def approx_field_quantiles(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate the percentiles of each field's values over all tickers."""
    return field_statistics.value_quantiles(_load_observations(spark, data))


def approx_field_reach(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate each field's distinct ticker and ticker-day counts, per month and overall."""
    return field_statistics.estimate_field_coverage(_load_observations(spark, data))


def similar_tickers(
    spark: SparkSession,
    data: DataSource,
    *,
    limit: int = 5,
    recall: float = DEFAULT_RECALL
) -> DataFrame:
    """Find each ticker's nearest neighbours by alert profile, as candidates for sharing a model.

    Distances are exact. The search continues until it reaches `recall` on a sample of tickers.
    """
    alerts = Inputs.of(spark, data).alerts()
    return find_nearest_peers(_materialise_profiles(spark, data, alerts), limit, recall)


def ticker_clusters(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    *,
    clusters: int = 5
) -> DataFrame:
    """Cluster tickers by alert profile, to build watchlists with common features."""
    alerts = Inputs.of(spark, data).alerts()
    assignments, centroids = cluster_tickers(
        _materialise_profiles(spark, data, alerts), clusters
    )
    alert_shares = inline(arrays_zip(typed_literal(alerts, "array<string>"), "mean"))
    centroids = centroids.select(
        "cluster_no", "n_tickers", alert_shares.alias("alert", "mean_share")
    )
    OutputFolder(spark, out_dir).publish("cluster_means", centroids)
    return assignments


def _load_observations(spark: SparkSession, data: DataSource) -> DataFrame:
    return load_valid_observations(Inputs.of(spark, data))


def _materialise_profiles(
    spark: SparkSession, data: DataSource, alerts: list[str]
) -> DataFrame:
    return materialise(
        build_alert_profiles(as_cells(_load_observations(spark, data)), alerts)
    )
