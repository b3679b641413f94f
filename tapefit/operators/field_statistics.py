"""Field profiling statistics: quantiles, coverage, drift and correlations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    least,
    lit,
    percentile_approx,
    posexplode,
    size,
    stddev_pop,
    struct,
    transform,
    trunc,
    when,
    xxhash64,
    zip_with,
)

from tapefit.functions.literals import typed_literal
from tapefit.functions.names import month_key
from tapefit.functions.scores import snap_to_zero
from tapefit.functions.series import bind, mean, moments, scaled
from tapefit.operators.frames import with_columns_evaluated_once
from tapefit.operators.histories import (
    BLANK,
    Slot,
    build_ticker_histories,
    zero_filled_series_sql,
)
from tapefit.operators.observations import MEASURES
from tapefit.sources.dictionaries import FieldRoles

PERCENTS = [1, 25, 50, 75, 99]
# Quantile estimates have a relative rank error of at most 1 / accuracy.
QUANTILE_ACCURACY = 5000
# HyperLogLog distinct counts use 2^14 registers, for a standard error below one percent.
SKETCH_BITS = 14
MIN_CORRELATION_DAYS = 10


def value_quantiles(observations: DataFrame) -> DataFrame:
    """Compute approximate percentiles of each field's values using mergeable sketches.

    Rows are deduplicated only after the shuffle. Duplicates are rare, so map-side deduplication
    would hold a whole scan in memory for no benefit.
    """
    quantiles = [percent / 100 for percent in PERCENTS]
    exploded_percentiles = inline(arrays_zip(lit(PERCENTS), "estimates")).alias(
        "pct", "estimate"
    )
    return (
        observations.select("row_id", "field_name", *MEASURES)
        .repartition("row_id")
        .distinct()
        .unpivot("field_name", MEASURES, "value_column", "value")
        .dropna(subset="value")
        .groupBy("field_name", "value_column")
        .agg(
            count("*").alias("n_values"),
            percentile_approx("value", quantiles, QUANTILE_ACCURACY).alias("estimates"),
        )
        .select("*", exploded_percentiles)
        .select("field_name", "value_column", "pct", "n_values", "estimate")
    )


def estimate_field_coverage(observations: DataFrame) -> DataFrame:
    """Estimate each field's distinct tickers and ticker-days, per month and over `all` months.

    Input rows are read once and never shuffled: the totals are unions of the monthly sketches.
    """
    sketch_keys = {
        "approx_tickers": xxhash64("ticker"),
        "approx_ticker_days": xxhash64("ticker", "obs_date"),
    }
    monthly_sketches = observations.groupBy("field_name", "file_month").agg(
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        *(
            hll_sketch_agg(key, SKETCH_BITS).alias(name)
            for name, key in sketch_keys.items()
        ),
    )
    return (
        monthly_sketches.withColumn(
            "file_month", explode(array("file_month", lit("all")))
        )
        .groupBy("field_name", "file_month")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_keys
            ),
        )
    )


def monthly_drift(cells: DataFrame) -> DataFrame:
    """Compute monthly means per ticker and field, and their shift in prior-month standard deviations."""
    series_key = ["ticker", "field_name"]
    measure = coalesce("alert_value", "value1")
    stddev = when(F.max(measure) > F.min(measure), stddev_pop(measure)).otherwise(0.0)
    month_window = Window.partitionBy(*series_key).orderBy("month")
    shift = expr("""IF(add_months(before.month, 1) = month,
              try_divide(mean_value - before.mean_value, before.sd_value), NULL)""")
    return (
        cells.filter(measure.isNotNull())
        .groupBy(*series_key, trunc("obs_date", "month").alias("month"))
        .agg(
            count("*").cast("int").alias("n_days"),
            avg(measure).alias("mean_value"),
            snap_to_zero(stddev).alias("sd_value"),
        )
        .withColumn(
            "before", lag(struct("month", "mean_value", "sd_value")).over(month_window)
        )
        .select(
            *series_key,
            month_key(col("month")).alias("obs_month"),
            "n_days",
            snap_to_zero("mean_value"),
            "sd_value",
            snap_to_zero(shift).alias("shift"),
        )
    )


def input_target_correlations(cells: DataFrame, roles: FieldRoles) -> DataFrame:
    """Compute the Pearson correlation of every input with every target, per ticker.

    Only days with a target value and at least one input cell are used; missing inputs are 0.
    Pairs are never shuffled: each correlation is the mean product of two standardised series in a row.
    """
    n_inputs = len(roles.inputs)
    target_names = roles.targets
    slots = [Slot(name) for name in roles.inputs]
    slots += [Slot(name, "value1", last_wins=False) for name in target_names]
    target_array = typed_literal(target_names, "array<string>")
    targets = posexplode(target_array).alias("target_no", "target_field")
    valid_days_sql = f"""filter(sequence(0, size(grid) - 1), day ->
        grid[day][{n_inputs} + target_no] < {BLANK}
        AND array_max(slice(grid[day], 1, {n_inputs})) IS NOT NULL)"""
    series = with_columns_evaluated_once(
        build_ticker_histories(cells, slots).select("*", targets),
        days=expr(valid_days_sql),
    )
    eligible_series = series.filter(size("days") >= MIN_CORRELATION_DAYS)
    input_slots = f"sequence(0, {max(n_inputs - 1, 0)})"
    zero_filled = with_columns_evaluated_once(
        eligible_series,
        x=expr(
            f"transform({input_slots}, slot -> {zero_filled_series_sql('slot', 'days')})"
        ),
        y=bind(
            expr(zero_filled_series_sql(f"{n_inputs} + target_no", "days")),
            _standardise_series,
        ),
    )

    def correlate_with_target(x: Column) -> Column:
        return bind(zip_with(_standardise_series(x), "y", lambda a, b: a * b), mean)

    named_correlations = arrays_zip(
        typed_literal(roles.inputs, "array<string>"),
        transform("x", correlate_with_target),
    )
    pairs = zero_filled.select(
        "ticker",
        "target_field",
        size("days").alias("n_days"),
        inline(named_correlations).alias("input_name", "correlation"),
    )
    clipped = greatest(least("correlation", lit(1.0)), lit(-1.0))
    return pairs.dropna().select(
        "ticker",
        "target_field",
        "input_name",
        "n_days",
        snap_to_zero(clipped).alias("correlation"),
    )


def _standardise_series(series: Column) -> Column:
    """Convert a series to z-scores, or return null if it is constant."""
    return bind(
        moments(series), lambda stats: when(~stats["constant"], scaled(series, stats))
    )
