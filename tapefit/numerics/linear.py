"""Linear models with an unpenalised intercept. A fit is a dict with `coefficients` and `intercept`."""

from collections.abc import Iterator, Sequence

import numpy as np

# Singular values below this fraction of the largest are treated as rounding noise.
RANK_TOLERANCE = 1e-10
TIE_TOLERANCE = 1e-9
MAX_SWEEPS = 100_000


def predict(fit: dict, x: np.ndarray) -> np.ndarray:
    """Predict one value per day. Unlike matmul, cumsum gives identical days identical results."""
    return (
        fit["intercept"]
        + (np.asarray(fit["coefficients"])[:, None] * x).cumsum(axis=0)[-1]
    )


def matvec(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute a matrix-vector product, batched over any leading dimensions."""
    return (matrices @ vectors[..., None])[..., 0]


def mean_centre(series: np.ndarray) -> np.ndarray:
    """Subtract each series' mean. Constant series become exactly 0 to avoid fitting rounding noise."""
    shifted = series - series[..., :1]
    total = shifted.sum(axis=-1, keepdims=True)
    if not np.isfinite(total).all():
        raise np.linalg.LinAlgError("values too large to standardise")
    return shifted - total / series.shape[-1]


def least_squares(x: np.ndarray, y: np.ndarray) -> dict:
    """Return the least-squares fit with minimum-norm coefficients."""
    return _with_intercept(
        np.linalg.lstsq(mean_centre(x).T, mean_centre(y), RANK_TOLERANCE)[0], x, y
    )


def ridge_path(x: np.ndarray, y: np.ndarray, penalties: Sequence[float]) -> list[dict]:
    """Fit one ridge model per penalty, minimising sum(residuals^2) + penalty * sum(weights^2)."""
    u, singular_values, vt = np.linalg.svd(mean_centre(x), full_matrices=False)
    numerator = singular_values * (vt @ mean_centre(y))
    return [
        _with_intercept(u @ (numerator / (singular_values**2 + penalty)), x, y)
        for penalty in penalties
    ]


def ridge(x: np.ndarray, y: np.ndarray, penalty: float) -> dict:
    """Fit a ridge model for a single penalty."""
    return ridge_path(x, y, [penalty])[0]


def select_principal_axes(
    x: np.ndarray, variance_ratio: float
) -> tuple[np.ndarray, float | None]:
    """Return the fewest principal axes (as rows) explaining `variance_ratio`, and their total ratio.

    Axes tied with the last one are included too, as the choice among them would be arbitrary.
    """
    axes, singular_values, _ = np.linalg.svd(mean_centre(x), full_matrices=False)
    if not singular_values.any():
        return axes.T[:0], None
    is_selected, ratios = select_by_explained_variance(singular_values, variance_ratio)
    return axes.T[is_selected], min(1.0, ratios[is_selected].sum())


def select_by_explained_variance(
    singular_values: np.ndarray, variance_ratio: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `select_principal_axes` mask and all variance ratios per row of singular values."""
    ratios = singular_values**2 / (singular_values**2).sum(axis=-1, keepdims=True)
    cutoff_index = np.argmax(
        ratios.cumsum(axis=-1) >= variance_ratio - 1e-14, axis=-1, keepdims=True
    )
    return (
        ratios >= np.take_along_axis(ratios, cutoff_index, -1) * (1 - TIE_TOLERANCE),
        ratios,
    )


def principal_component_fit(
    x: np.ndarray, y: np.ndarray, variance_ratio: float
) -> dict:
    """Fit a principal component regression, with coefficients mapped back to the inputs."""
    axes, explained_ratio = select_principal_axes(x, variance_ratio)
    components = axes @ mean_centre(x)
    weights = components @ mean_centre(y) / (components**2).sum(axis=1)
    fit = _with_intercept(weights @ axes, x, y)
    return {**fit, "n_components": len(axes), "explained_share": explained_ratio}


def elastic_net(
    x: np.ndarray, y: np.ndarray, l1_penalty: float, l2_penalty: float
) -> dict:
    """Minimise MSE / 2 + l1_penalty * sum(|weights|) + l2_penalty * sum(weights^2).

    Coordinate descent only has to find the weights' signs. Given those, the minimum solves a
    linear system, and it is returned as soon as it meets the KKT optimality conditions.
    """
    inputs, target = mean_centre(x), mean_centre(y)
    hessian = inputs @ inputs.T / len(y) + 2 * l2_penalty * np.eye(len(x))
    xy_covariance = inputs @ target / len(y)
    estimate = np.zeros(len(x))
    for _ in range(MAX_SWEEPS):
        for i, row in enumerate(hessian):
            rho = xy_covariance[i] - row @ estimate + row[i] * estimate[i]
            estimate[i] = (
                max(rho - l1_penalty, 0.0) + min(rho + l1_penalty, 0.0)
            ) / row[i]
        signs, active = np.sign(estimate), estimate != 0
        weights = np.zeros(len(x))
        weights[active] = np.linalg.solve(
            hessian[active][:, active], (xy_covariance - l1_penalty * signs)[active]
        )
        gradient_in_bounds = (
            np.abs(xy_covariance - hessian @ weights).max() <= l1_penalty + 1e-12
        )
        if gradient_in_bounds and (weights * signs).min() >= -1e-12:
            loss = np.mean((target - weights @ inputs) ** 2) / 2
            objective = (
                loss
                + l1_penalty * np.abs(weights).sum()
                + l2_penalty * weights @ weights
            )
            return {**_with_intercept(weights, x, y), "objective": objective}
    raise np.linalg.LinAlgError("the elastic net did not converge")


def forward_selection(
    x: np.ndarray, y: np.ndarray, names: Sequence[str], min_gain: float
) -> Iterator[dict]:
    """Add inputs greedily by R^2 gain until it falls below `min_gain`. Break ties by smallest name."""
    inputs, residuals = mean_centre(x), mean_centre(y)
    total_ss = residuals @ residuals
    min_input_ss = (inputs**2).sum(axis=1) * RANK_TOLERANCE**2
    selected: list[int] = []
    while total_ss > 0 and len(selected) < len(x):
        # `inputs` and `residuals` have been orthogonalised against the selected inputs.
        input_ss = (inputs**2).sum(axis=1)
        gains = (
            (inputs @ residuals) ** 2
            / np.where(input_ss > min_input_ss, input_ss, np.inf)
            / total_ss
        )
        if gains.max() < min_gain:
            return
        best = min(
            np.flatnonzero(gains >= gains.max() - TIE_TOLERANCE), key=lambda i: names[i]
        )
        selected.append(best)
        direction = inputs[best] / np.sqrt(input_ss[best])
        inputs = inputs - np.outer(inputs @ direction, direction)
        residuals = residuals - (residuals @ direction) * direction
        weights = np.zeros(len(x))
        weights[selected] = least_squares(x[selected], y)["coefficients"]
        step = {"step_no": len(selected), "input_name": names[best]}
        yield {
            **_with_intercept(weights, x, y),
            **step,
            "train_r2": 1 - residuals @ residuals / total_ss,
        }


def collinearity_r_squared(x: np.ndarray) -> np.ndarray:
    """Return the R^2 of regressing each input on all the others, or 0 for a constant input."""
    inputs = mean_centre(x)
    r2_values = np.zeros(len(x))
    for i in np.flatnonzero(inputs.any(axis=1)):
        others = np.delete(inputs, i, axis=0).T
        residuals = (
            inputs[i] - others @ np.linalg.lstsq(others, inputs[i], RANK_TOLERANCE)[0]
        )
        r2_values[i] = 1 - residuals @ residuals / (inputs[i] @ inputs[i])
    return r2_values


def _with_intercept(weights: np.ndarray, x: np.ndarray, y: np.ndarray) -> dict:
    return {"coefficients": weights, "intercept": (y - weights @ x).sum() / len(y)}
