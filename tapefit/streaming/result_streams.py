"""Result streams: incremental leaderboard updates from incoming result files."""

from pyspark.sql import DataFrame, SparkSession

from tapefit.operators.frames import materialise_distinct_keys, filter_by_tickers
from tapefit.operators.results import latest_fits, monthly_top_rows, result_lines
from tapefit.session import materialise
from tapefit.sources.inputs import DataSource
from tapefit.streaming.runner import LandingZone, StreamJob


def stream_leaderboard(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    *,
    landing: LandingZone | None = None,
    limit: int = 100,
) -> DataFrame:
    """Maintain the top `limit` rows of each month's leaderboard as result files arrive.

    A newer fit with a lower score can drop its model's rows and promote others, so all current
    results are stored and the leaderboards of affected months are recomputed from them.
    """
    job = StreamJob("leaderboard", "past_results", spark, data, out_dir, landing)
    tickers = job.inputs.tickers()
    results_table = job.out.table(
        "current_results", partition_by=["ticker_date"], by_ticker=True
    )
    leaderboard_table = job.out.table(
        "boards", partition_by=["ticker_date"], order=["board_rank"]
    )

    def process_batch(past_results: DataFrame) -> None:
        lines = materialise(result_lines(past_results))
        affected_keys = materialise_distinct_keys(lines, "ticker", "ticker_date")
        results_table.merge(lines, affected_keys, latest_fits)
        affected_months = affected_keys.select("ticker_date").distinct()
        candidates = filter_by_tickers(
            results_table.read_groups(affected_months), tickers
        )
        leaderboard_table.replace_groups(
            monthly_top_rows(candidates, limit), affected_months
        )

    job.run(process_batch)
    return leaderboard_table.read()
