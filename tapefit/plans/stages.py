"""Shared upstream stages of the modelling jobs, from input tables to matrices and saved models."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tapefit.operators.matrices import (
    FILL_THRESHOLD,
    MODEL_KEY,
    build_matrices,
    candidate_models,
    filter_valid_matrices,
)
from tapefit.operators.matrix_quality import model_statuses, unfitted_models
from tapefit.operators.observations import (
    DOWNLOAD_KEY,
    as_cells,
    in_months,
    is_valid_line,
    parse_lines,
)
from tapefit.operators.regression import fit_least_squares, filter_successful_fits
from tapefit.operators.scaling import training_sets
from tapefit.operators.scoring import build_scoring_models
from tapefit.session import materialise
from tapefit.sources.dictionaries import Target
from tapefit.sources.inputs import DataSource, Inputs
from tapefit.sources.outputs import OutputFolder, scoped_output_path


def load_valid_observations(inputs: Inputs) -> DataFrame:
    """Load the observations that have both a date and a field name."""
    return load_observation_lines(inputs).filter(is_valid_line())


def load_observation_lines(inputs: Inputs) -> DataFrame:
    """Read the typed table if one is configured; otherwise parse the raw lines."""
    typed_table = inputs.typed()
    return (
        typed_table.read() if typed_table else parse_lines(inputs.table("observations"))
    )


def load_observation_origins(inputs: Inputs) -> DataFrame:
    """Load the download key of each observation line without parsing the lines."""
    typed_table = inputs.typed()
    return (typed_table.read() if typed_table else inputs.table("observations")).select(
        *DOWNLOAD_KEY
    )


class ModelPreparation:
    """Prepares models for watchlist tickers and catalog targets, over one month or the full history."""

    def __init__(
        self,
        spark: SparkSession,
        data: DataSource,
        month: str | None = None,
        threshold: float = FILL_THRESHOLD,
    ):
        self.inputs = Inputs.of(spark, data)
        self.tickers = self.inputs.tickers()
        self.targets = self.inputs.targets()
        self.month = month
        self._threshold = threshold

    def rows(self) -> DataFrame:
        """Return typed observations for the selected months. May also include non-watchlist tickers."""
        in_scope = in_months(self.month) & self.inputs.may_be_watched()
        return load_valid_observations(self.inputs).filter(in_scope)

    def candidates(self, targets: Sequence[Target] | None = None) -> DataFrame:
        """Return every candidate model with its fill threshold and date alignment results."""
        targets = self.targets if targets is None else targets
        return candidate_models(
            as_cells(self.rows()), self.tickers, targets, self._threshold
        )

    def matrices(self) -> DataFrame:
        """Return the matrices of the models that can be prepared."""
        return filter_valid_matrices(build_matrices(self.candidates()))

    def training_sets(self) -> DataFrame:
        """Split and standardise the matrices that have enough rows for fitting."""
        return training_sets(self.matrices())

    @functools.cached_property
    def fingerprint(self) -> str:
        """Fingerprint of all inputs and settings that the matrices depend on."""
        typed_table = self.inputs.typed()
        table_names = ["watchlists", "field_catalog"] + (
            [] if typed_table else ["observations"]
        )
        typed_folders = typed_table.folders() if typed_table else None
        return self.inputs.fingerprint(
            table_names, typed_folders, self.month, self._threshold
        )

    def stored_matrices(self, out: OutputFolder) -> DataFrame:
        """Return the `matrices` table, including invalid models. Rebuilds it if missing or stale."""
        return out.stage(
            scoped_output_path("matrices", self.month),
            self.fingerprint,
            lambda: build_matrices(self.candidates()),
            self.tickers,
            order=["target_name"],
        )

    def saved_linear_models(self, out: OutputFolder) -> DataFrame:
        """Return the `linear_models` table of weights and scaling. Refits if it is missing or stale."""

        def fit() -> DataFrame:
            fits = materialise(fit_least_squares(self.training_sets()))
            out.report(
                "unsaved_models",
                fits.dropna(subset="failure").select(*MODEL_KEY, "failure"),
            )
            return build_scoring_models(filter_successful_fits(fits), self.targets)

        sort_order = ["target_name"]
        return out.stage(
            "linear_models", self.fingerprint, fit, self.tickers, order=sort_order
        )

    def statuses(self, matrices: DataFrame) -> DataFrame:
        """Return a status per watchlist ticker and target. `matrices` must include invalid models."""
        return model_statuses(matrices, self.tickers, self.targets)

    def skipped(self, matrices: DataFrame, completed_models: DataFrame) -> DataFrame:
        """Return the watchlist models missing from `completed_models`, with the reason for each."""
        return unfitted_models(self.statuses(matrices), completed_models)


def fit_models_from_cells(
    cells: DataFrame,
    tickers: DataFrame,
    targets: Sequence[Target],
    group_keys: Sequence[str] = ("ticker",),
) -> DataFrame:
    """Prepare, fit and score linear models for cells grouped by `group_keys`, in one query plan."""
    matrices = build_matrices(
        candidate_models(cells, tickers, targets, keys=group_keys), group_keys
    )
    return fit_least_squares(training_sets(filter_valid_matrices(matrices)))
