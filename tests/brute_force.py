"""The modelling rules in their plainest form, one model at a time, to check the jobs against."""

import functools
from dataclasses import dataclass, replace

import numpy as np

from tapefit.statements import load_sql_statement
from tests.support import sql


@dataclass(frozen=True)
class Matrix:
    """A model's days as rows."""

    key: tuple
    names: list[str]
    dates: list
    x: np.ndarray
    y: np.ndarray

    @property
    def n_test(self) -> int:
        return 3 * len(self.y) // 10

    @property
    def n_train(self) -> int:
        return len(self.y) - self.n_test

    @property
    def train(self) -> tuple[np.ndarray, np.ndarray]:
        return self.x[: self.n_train], self.y[: self.n_train]

    @property
    def test(self) -> tuple[np.ndarray, np.ndarray]:
        return self.x[self.n_train :], self.y[self.n_train :]

    def standardised(self) -> "Matrix":
        return replace(self, x=scale(self.x, self.x), y=scale(self.y, self.y))


def scale(values: np.ndarray, like: np.ndarray) -> np.ndarray:
    """Values in the standardised units of `like`; 0 in columns where that is constant."""
    varies = like.max(axis=0) > like.min(axis=0)
    return varies * (values - like.mean(axis=0)) / np.where(varies, like.std(axis=0), 1)


def unscale(values: np.ndarray, like: np.ndarray) -> np.ndarray:
    return values * like.std() + like.mean()


def snap_to_zero(value, noise: float = 1e-9):
    return 0.0 if value is not None and abs(value) < noise else value


def fit(x: np.ndarray, y: np.ndarray, penalty: float = 0.0) -> tuple[np.ndarray, float]:
    """Smallest-norm least squares, or ridge, as (weights, intercept)."""
    centred = (x - x.mean(axis=0)) * (x.max(axis=0) > x.min(axis=0))
    padded = np.vstack([centred, np.sqrt(penalty) * np.eye(x.shape[1])])
    weights = np.linalg.pinv(padded, 1e-11) @ np.append(
        y - y.mean(), np.zeros(x.shape[1])
    )
    return weights, y.mean() - x.mean(axis=0) @ weights


def r2(actual: np.ndarray, predicted: np.ndarray) -> float | None:
    if len(actual) < 2:
        return None
    if actual.min() == actual.max():
        return float(np.abs(actual - predicted).max() < 1e-9)
    return snap_to_zero(1 - np.mean((actual - predicted) ** 2) / actual.var())


def score(fitted: tuple, x: np.ndarray, y: np.ndarray) -> float | None:
    weights, intercept = fitted
    return r2(y, x @ weights + intercept)


def root(value: float | None) -> float | None:
    return None if value is None else np.sign(value) * np.sqrt(abs(value))


def fit_linear_models(matrices):
    """(raw matrix, (weights, intercept), r2) of every model with a test day."""
    for matrix in matrices:
        if matrix.n_test:
            scaled = matrix.standardised()
            fitted = fit(*scaled.train)
            yield matrix, fitted, score(fitted, *scaled.test)


@functools.cache
def matrices_of(folder: str, query: str) -> list[Matrix]:
    """Matrices from a query that gives keys, then obs_date, input_name, x and y."""
    cells = sql(folder, query).to_pandas()
    found = []
    for key, rows in cells.groupby(list(cells.columns[:-4])):
        x = rows.pivot(index="obs_date", columns="input_name", values="x")
        y = rows.groupby("obs_date")["y"].first()
        found.append(
            Matrix(key, list(x.columns), list(x.index), x.to_numpy(), y.to_numpy())
        )
    return found


def load_history_matrices(folder: str) -> list[Matrix]:
    return matrices_of(folder, load_sql_statement("prepare_target_matrices"))


def training_sets(folder: str) -> list[Matrix]:
    return [
        matrix.standardised()
        for matrix in load_history_matrices(folder)
        if matrix.n_test
    ]


def load_month_matrices(folder: str) -> list[Matrix]:
    return matrices_of(
        folder,
        f"""SELECT ticker, scope, target_name, obs_date, input_name,
                coalesce(x, 0) AS x, coalesce(y, 0) AS y
            FROM ({load_sql_statement("aligned_cells")}) WHERE scope <> 'history' AND target_kept""",
    )


def build_pooled_datasets(folder: str):
    """Per target: its name, inputs, models, and the stacked (x, y) of train and of test days."""
    models = training_sets(folder)
    for target in sorted({model.key[1] for model in models}):
        own = [model for model in models if model.key[1] == target]
        names = sorted({name for model in own for name in model.names})
        wide = [
            replace(model, x=model.x @ np.equal.outer(model.names, names).astype(float))
            for model in own
        ]
        train, test = (
            tuple(map(np.concatenate, zip(*(getattr(model, part) for model in wide))))
            for part in ("train", "test")
        )
        yield target, names, own, train, test
