"""Role matrix jobs: build input and target matrices per ticker-month and find common features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, format_string, lit, sort_array, to_json

from tapefit.functions.literals import create_local_dataframe
from tapefit.functions.scores import WEIGHT_TOLERANCE
from tapefit.operators import roles
from tapefit.operators.observations import as_cells, in_months
from tapefit.operators.regression import explode_coefficients, fit_least_squares
from tapefit.operators.roles import ROLE_FILL_THRESHOLD
from tapefit.operators.scaling import training_sets
from tapefit.plans.stages import load_valid_observations
from tapefit.session import materialise, run_concurrently
from tapefit.sources.dictionaries import find_invalid_role_lines
from tapefit.sources.inputs import DataSource, Inputs
from tapefit.sources.outputs import OutputFolder, scoped_output_path
from tapefit.sources.text_files import write_text_files
from tapefit.sources.ticker_folders import build_role_matrix_files

DEFAULT_MONTH = "202108"


def prepare_role_matrices(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    *,
    month: str = DEFAULT_MONTH,
    threshold: float = ROLE_FILL_THRESHOLD,
    export_csv: bool = False,
) -> DataFrame:
    """Build each watchlist ticker's input and target matrices for a month from the role dictionary.

    Dictionary lines without a valid role are reported and skipped. The two matrices are not
    aligned by date. Returns one row per ticker, retained column and day.
    """
    inputs = Inputs.of(spark, data)
    out = OutputFolder(spark, out_dir)
    sides = roles.explode_matrix_sides(_load_role_matrices(inputs, month, threshold))
    tickers = inputs.tickers()
    stored_sides, _ = run_concurrently(
        spark,
        lambda: out.replace_tickers(
            scoped_output_path("role_matrices", month), sides, tickers, ["side"]
        ),
        lambda: out.report(
            "invalid_role_lines", find_invalid_role_lines(inputs.table("field_roles"))
        ),
    )
    if export_csv:
        out.export("role_matrices", build_role_matrix_files(stored_sides), tickers)
    return roles.explode_side_cells(stored_sides).drop("file_month")


def common_features(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    *,
    month: str = DEFAULT_MONTH,
    threshold: float = ROLE_FILL_THRESHOLD,
) -> DataFrame:
    """Find the columns retained for every watchlist ticker and write one JSON array per side."""
    out = OutputFolder(spark, out_dir)
    retained_columns = roles.select_retained_column_names(
        _load_role_matrices(Inputs.of(spark, data), month, threshold)
    )
    common_columns = out.publish(
        "common_features", roles.find_common_columns(materialise(retained_columns))
    )
    files = (
        create_local_dataframe(spark, [(side,) for side in roles.SIDES], "side string")
        .join(common_columns, "side", "left")
        .groupBy(format_string("common_%s_features.txt", "side").alias("file"))
        .agg(to_json(sort_array(collect_list("column_name"))).alias("text"))
    )
    write_text_files(files.withColumn("header", lit("")), out.path(""))
    return common_columns


def common_features_by_list(
    spark: SparkSession, data: DataSource, *, threshold: float = ROLE_FILL_THRESHOLD
) -> DataFrame:
    """Find the common and nearly common columns of every watchlist and month in one run."""
    inputs = Inputs.of(spark, data)
    retained_columns = roles.select_retained_column_names(
        _load_role_matrices(inputs, None, threshold)
    )
    return roles.find_common_columns_by_watchlist(
        retained_columns, inputs.watchlist_lines(), inputs.roles()
    )


def shared_input_sets(
    spark: SparkSession, data: DataSource, *, threshold: float = ROLE_FILL_THRESHOLD
) -> DataFrame:
    """Find frequent itemsets of inputs retained together in at least half of the ticker-months."""
    matrices = _load_role_matrices(Inputs.of(spark, data), None, threshold)
    return roles.find_frequent_input_sets(roles.select_retained_column_names(matrices))


def role_regressions(
    spark: SparkSession,
    data: DataSource,
    *,
    month: str = DEFAULT_MONTH,
    threshold: float = ROLE_FILL_THRESHOLD,
) -> DataFrame:
    """Regress each retained target column of a ticker's role matrices on all retained inputs."""
    matrices = _load_role_matrices(Inputs.of(spark, data), month, threshold)
    fits = fit_least_squares(training_sets(roles.build_role_model_matrices(matrices)))
    return explode_coefficients(fits, WEIGHT_TOLERANCE).select(
        "ticker", "target_column", "input_name", "n_train", "coefficient", "r2_value"
    )


def _load_role_matrices(
    inputs: Inputs, month: str | None, threshold: float
) -> DataFrame:
    """Build the role matrices for `month`, or separately for each stored month if it is None."""
    rows = load_valid_observations(inputs).filter(inputs.may_be_watched())
    cells = as_cells(rows.filter(in_months(month)) if month else rows)
    return roles.build_role_matrices(cells, inputs.tickers(), inputs.roles(), threshold)
