"""Score new daily pages with saved linear models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from tapefit.functions.literals import typed_literal
from tapefit.functions.scores import snap_to_zero
from tapefit.functions.series import unstandardise
from tapefit.operators.frames import with_columns_evaluated_once
from tapefit.operators.matrices import MODEL_KEY
from tapefit.operators.pages import PAGE_DAY_KEY
from tapefit.sources.dictionaries import Target

# Flag a day when its absolute residual exceeds this many standard deviations of the target.
ANOMALY_THRESHOLD = 3


def build_scoring_models(fits: DataFrame, targets: Sequence[Target]) -> DataFrame:
    """Select the fields needed for scoring: coefficients, scaling, declared inputs and last date."""
    inputs_by_target = {target.name: target.inputs for target in targets}
    return fits.select(
        *MODEL_KEY,
        "target_field",
        array_max("dates").alias("last_day"),
        typed_literal(inputs_by_target, "map<string, array<string>>")[
            col("target_name")
        ].alias("declared"),
        arrays_zip(
            col("input_names").alias("name"),
            col("x_scale").alias("scale"),
            col("coefficients").alias("weight"),
        ).alias("inputs"),
        "intercept",
        "y_scale",
    )


def score_pages(records: DataFrame, models: DataFrame) -> DataFrame:
    """Score each page with its ticker's models, returning one row per page and model.

    Only pages dated after the model's `last_day` that contain a declared input are scored.

    Each page is aggregated to one row in the partition where it was parsed, before the join to the
    models. No aggregation follows the join, so Spark can split a hot ticker's skewed partition.
    """
    page_key = ["fetch_id", *PAGE_DAY_KEY]
    values = struct(
        max_by("alert_value", "record_no").alias("alert_value"),
        min_by("value1", "record_no").alias("value1"),
    )
    pages_with_models = (
        records.groupBy(*page_key, "field_name")
        .agg(values.alias("values"))
        .groupBy(*page_key)
        .agg(expr("map_from_entries(collect_list((field_name, values))) AS fields"))
        .join(models, "ticker")
        .filter("page_date > last_day AND arrays_overlap(map_keys(fields), declared)")
    )
    predicted_scaled = expr(
        """aggregate(inputs, intercept, (total, input) -> total + IF(input.scale.constant, 0D,
            input.weight * (coalesce(fields[input.name].alert_value, 0D) - input.scale.mean)
                / input.scale.sd))"""
    )
    scored = with_columns_evaluated_once(
        pages_with_models,
        output=predicted_scaled,
        actual=expr("fields[target_field].value1"),
    )
    predicted = snap_to_zero(unstandardise(col("output"), col("y_scale")))
    scaled_residual = try_divide(col("actual") - predicted, "y_scale.sd")
    anomaly_score = when(~col("y_scale.constant"), snap_to_zero(scaled_residual))
    return scored.select(
        "fetch_id",
        "target_name",
        *PAGE_DAY_KEY,
        predicted.alias("predicted"),
        "actual",
        anomaly_score.alias("surprise"),
        coalesce(F.abs(anomaly_score) > ANOMALY_THRESHOLD, lit(False)).alias("flagged"),
    )
