"""NumPy routines that fit the additive model to a batch of equal-length monthly series.

The model follows Taylor and Letham, "Forecasting at scale" (2018): a piecewise-linear trend with fixed
changepoints and a Laplace prior on the slope changes, plus yearly Fourier seasonality with a normal prior.
"""

import numpy as np

# Up to 25 changepoints in the first 80% of the history, with a Laplace prior of this scale on the slope changes.
MAX_BENDS = 25
BEND_RANGE = 0.8
BEND_PRIOR_SCALE = 0.05

# A series has a structural break (e.g. a shop closure) if its mean squared error under the default prior exceeds
# this multiple of its noise variance. Its slope changes are then refitted with the wider prior.
BREAK_ERROR_RATIO = 2.0
BREAK_PRIOR_SCALE = 1.0
# Units are overdispersed counts (often sold several at a time), so allow this much sampling variance per unit.
VARIANCE_PER_UNIT = 4.0

MIN_MONTHS_FOR_TREND = 3
MIN_MONTHS_FOR_BREAK = 12
MIN_MONTHS_FOR_SEASON = 25

# The 90th percentile of the normal distribution, for an 80% interval.
INTERVAL_Z = 1.2815515655446004

COMPONENTS = ("trend", "yearly", "margin", "bend")

_CURVE_STIFFNESS = 0.02
_SMALLEST_NOISE = 1e-8

# Solver tolerance for each outer iteration. Early iterations only need to approximate the noise variance.
_TOLERANCES = (1e-3, 1e-4, 1e-8)
_STEPS_PER_CHECK = 10
_MAX_CHECKS = 1000


def fit_batch(y: np.ndarray, horizon: int) -> dict[str, np.ndarray]:
    """Fit each row of ``y`` independently and return its components over the history plus ``horizon`` months.

    ``margin`` is the half-width of the prediction interval, and ``bend`` is the slope change in units per
    month. The trend of a constant or very short series is its mean.
    """
    n_series, n_months = y.shape
    components = {name: np.zeros((n_series, n_months + horizon)) for name in COMPONENTS}
    if n_months == 0:
        return components
    components["trend"][:] = y.mean(axis=1, keepdims=True)
    is_nonconstant = y.min(axis=1) < y.max(axis=1)
    if n_months >= MIN_MONTHS_FOR_TREND:
        scale = np.abs(y[is_nonconstant]).max(axis=1, keepdims=True)
        sampling_variance = (
            VARIANCE_PER_UNIT
            * np.abs(y[is_nonconstant]).mean(axis=1, keepdims=True)
            / scale**2
        )
        for name, values in _fit_scaled(
            y[is_nonconstant] / scale, sampling_variance, horizon
        ).items():
            components[name][is_nonconstant] = values * scale
    elif n_months > 1:
        components["margin"][:] = (
            INTERVAL_Z
            * y.std(axis=1, ddof=1, keepdims=True)
            * np.sqrt(1 + 1 / n_months)
        )
    return components


def _fit_scaled(
    y: np.ndarray, sampling_variance: np.ndarray, horizon: int
) -> dict[str, np.ndarray]:
    n = y.shape[1]
    months = np.arange(n + horizon)
    last_changepoint = int(n * BEND_RANGE) - 1
    changepoints = (
        np.linspace(0, last_changepoint, min(MAX_BENDS, last_changepoint) + 1)
        .round()
        .astype(int)[1:]
    )
    hinge_features = np.maximum(months[:, None] - changepoints, 0) / (n - 1)
    linear_features = np.column_stack([np.ones(len(months)), months / (n - 1)])
    seasonal_features = (
        _fourier_features(months)
        if n >= MIN_MONTHS_FOR_SEASON
        else np.empty((len(months), 0))
    )

    # Estimate the slope changes first, with the linear and seasonal terms projected out.
    base_features = np.hstack([linear_features, seasonal_features])
    base_pinv = np.linalg.pinv(base_features[:n])
    base_annihilator = np.eye(n) - base_features[:n] @ base_pinv
    slope_changes = _fit_slope_changes(
        y, hinge_features[:n], base_annihilator, sampling_variance
    )
    changepoint_trend = _rowwise_matmul(hinge_features, slope_changes)
    y_adjusted = y - changepoint_trend[:, :n]
    squared_error = (_rowwise_matmul(base_annihilator, y_adjusted) ** 2).sum(axis=1)
    variance = squared_error / np.maximum(
        n - base_features.shape[1] - np.count_nonzero(slope_changes, axis=1), 1
    )

    linear_pinv = np.linalg.pinv(linear_features[:n])
    linear_annihilator = np.eye(n) - linear_features[:n] @ linear_pinv
    error_budget = (_rowwise_matmul(linear_annihilator, y) ** 2).sum(
        axis=1
    ) - squared_error
    yearly = _rowwise_matmul(
        seasonal_features,
        _shrink(
            _rowwise_matmul(base_pinv[2:], y_adjusted),
            linear_annihilator @ seasonal_features[:n],
            variance,
            error_budget,
        ),
    )
    trend = (
        _rowwise_matmul(
            linear_features, _rowwise_matmul(linear_pinv, y_adjusted - yearly[:, :n])
        )
        + changepoint_trend
    )

    leverage = ((base_features @ base_pinv) ** 2).sum(axis=1)
    monthly_slope_changes = np.zeros_like(trend)
    monthly_slope_changes[:, changepoints] = slope_changes / (n - 1)
    margin = INTERVAL_Z * np.sqrt(np.outer(variance, 1 + leverage))
    return {
        "trend": trend,
        "yearly": yearly,
        "margin": margin,
        "bend": monthly_slope_changes,
    }


def _fourier_features(months: np.ndarray) -> np.ndarray:
    """Build yearly Fourier features. Monthly data resolves six harmonics, and the sixth has no sine term."""
    angles = np.outer(months % 12, np.arange(1, 7)) * (2 * np.pi / 12)
    return np.hstack([np.cos(angles), np.sin(angles[:, :-1])])


def _shrink(
    weights: np.ndarray,
    columns: np.ndarray,
    variance: np.ndarray,
    error_budget: np.ndarray,
) -> np.ndarray:
    """Convert least-squares weights to ridge estimates, using their mean square as the prior variance.

    This preserves strong seasonality and damps noisy seasonality. Weights are left unchanged where shrinkage
    would add more than ``error_budget`` to the squared error, making the fit worse than a straight line.
    """
    if not columns.shape[1]:
        return weights
    eigenvalues, eigenvectors = np.linalg.eigh(columns.T @ columns)
    ridge_penalty = variance[:, None] / _noise_variance(weights)
    shrinkage = (
        _rowwise_matmul(eigenvectors.T, weights)
        * ridge_penalty
        / (eigenvalues + ridge_penalty)
    )
    within_budget = (eigenvalues * shrinkage**2).sum(axis=1) <= error_budget
    return weights - _rowwise_matmul(eigenvectors, shrinkage) * within_budget[:, None]


def _fit_slope_changes(
    y: np.ndarray,
    hinge_features: np.ndarray,
    base_annihilator: np.ndarray,
    sampling_variance: np.ndarray,
) -> np.ndarray:
    """Estimate slope changes under the default prior, or the wider prior for series with a structural break."""
    y = _rowwise_matmul(base_annihilator, y)
    hinge_features = base_annihilator @ hinge_features
    gram = hinge_features.T @ hinge_features
    # Initialise the noise variance from the residuals of a flexible trend. With a linear trend, a large slope
    # change would count as noise and inflate the penalty enough to suppress that change.
    smoother_residual_matrix = base_annihilator - hinge_features @ np.linalg.solve(
        gram + _CURVE_STIFFNESS * np.eye(len(gram)), hinge_features.T
    )
    noise_variance = (
        _noise_variance(_rowwise_matmul(smoother_residual_matrix, y))
        * (base_annihilator**2).sum()
        / (smoother_residual_matrix**2).sum()
    )
    slope_changes = _estimate_map_slope_changes(
        y, hinge_features, noise_variance, BEND_PRIOR_SCALE
    )
    if y.shape[1] >= MIN_MONTHS_FOR_BREAK:
        has_break = (
            _noise_variance(y - _rowwise_matmul(hinge_features, slope_changes))
            > BREAK_ERROR_RATIO * (noise_variance + sampling_variance)
        )[:, 0]
        slope_changes[has_break] = _estimate_map_slope_changes(
            y[has_break], hinge_features, noise_variance[has_break], BREAK_PRIOR_SCALE
        )
    return slope_changes


def _estimate_map_slope_changes(
    y: np.ndarray,
    hinge_features: np.ndarray,
    initial_variance: np.ndarray,
    prior_scale: float,
) -> np.ndarray:
    """Compute MAP slope changes with a lasso whose penalty is the noise variance divided by the prior scale.

    Slope changes and noise variance are estimated alternately. If no hinge feature's correlation with the
    series exceeds the penalty, the solution is known to be 0, so most sparse series skip the solver.
    """
    gram = hinge_features.T @ hinge_features
    correlations = _rowwise_matmul(hinge_features.T, y)
    noise_variance = initial_variance.copy()
    for tolerance in _TOLERANCES:
        slope_changes = np.zeros_like(correlations)
        penalty = noise_variance / prior_scale
        is_active = (np.abs(correlations) > penalty).any(axis=1)
        if not is_active.any():
            break
        slope_changes[is_active] = _solve_lasso(
            gram, correlations[is_active], penalty[is_active], tolerance
        )
        noise_variance[is_active] = _noise_variance(
            y[is_active] - _rowwise_matmul(hinge_features, slope_changes[is_active])
        )
    return slope_changes


def _solve_lasso(
    gram: np.ndarray, correlations: np.ndarray, penalty: np.ndarray, tolerance: float
) -> np.ndarray:
    """Solve one lasso per row with ADMM. Using the penalty as the step parameter makes the soft threshold 1.

    A row converges once neither its solution nor its dual changes by more than the tolerance in an iteration.
    A row that never converges is reset to zero if its last iterate has a worse objective than the zero solution.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    solutions = np.zeros_like(correlations)
    duals = np.zeros_like(correlations)
    active_rows = np.arange(len(correlations))
    for _ in range(_MAX_CHECKS):
        solution = solutions[active_rows]
        dual = duals[active_rows]
        active_correlations = correlations[active_rows]
        active_penalty = penalty[active_rows]
        for _ in range(_STEPS_PER_CHECK):
            previous_proposal = solution + dual
            rotated_rhs = _rowwise_matmul(
                eigenvectors.T, active_correlations + active_penalty * (solution - dual)
            )
            proposal = (
                _rowwise_matmul(
                    eigenvectors, rotated_rhs / (eigenvalues + active_penalty)
                )
                + dual
            )
            dual = proposal.clip(-1, 1)
            solution = proposal - dual
        solutions[active_rows], duals[active_rows] = solution, dual
        active_rows = active_rows[
            np.abs(proposal - previous_proposal).max(axis=1) > tolerance
        ]
        if not len(active_rows):
            return solutions
    last_iterate = solutions[active_rows]
    objective = (
        last_iterate
        * (_rowwise_matmul(gram, last_iterate) / 2 - correlations[active_rows])
        + penalty[active_rows] * np.abs(last_iterate)
    ).sum(axis=1)
    solutions[active_rows[objective > 0]] = 0
    return solutions


def _noise_variance(residuals: np.ndarray) -> np.ndarray:
    return (residuals**2).mean(axis=1, keepdims=True).clip(min=_SMALLEST_NOISE)


def _rowwise_matmul(matrix: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Multiply each row by the matrix. Unlike BLAS, einsum rounds a row identically regardless of its batch."""
    return np.einsum(
        "ij,kj->ik", np.ascontiguousarray(rows), np.ascontiguousarray(matrix)
    )
