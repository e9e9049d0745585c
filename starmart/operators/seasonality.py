"""Level and seasonality corrections for a weekday-mean forecast of a daily time series.

Days are counted from 1970-01-01. The model is multiplicative: level * weekday * month.
"""

import numpy as np

# Candidate lookback windows, in days, for the current level. Backtests select the best one.
LEVEL_SPANS = (28, 91, 365)
# Backtests start weekly over the last year. The last quarter's error is used if it is higher.
BACKTEST_DAYS = 365
BACKTEST_STEP = 7
LATEST_TESTS = 13
# Shrink each monthly index toward 1 with a prior equivalent to this many average days.
SEASON_PRIOR_DAYS = 2
# Deviations within this many typical backtest errors are treated as noise; larger ones are shrunk.
NOISE_STANDARD_ERRORS = 3


def compute_correction_factors(
    days: np.ndarray, values: np.ndarray, forecast_days: np.ndarray, horizon: int
) -> np.ndarray:
    """Return the weekday-mean multiplier for each forecast day, or 1 if history supports no change.

    Forecast error is estimated with rolling-origin backtests of ``horizon`` days.
    """
    origins = (
        max(days, default=0) - horizon - np.arange(0, BACKTEST_DAYS, BACKTEST_STEP)
    )
    errors = []
    for origin in origins:
        is_train = days <= origin
        is_test = (days > origin) & (days <= origin + horizon)
        baseline = _weekday_means(days[is_train], values[is_train])[days[is_test] % 7]
        if baseline.any():
            predicted = (
                _compute_candidate_factors(
                    days[is_train], values[is_train], days[is_test]
                )
                @ baseline
            )
            errors.append(abs(predicted - values[is_test].sum()) / baseline.sum())
    if not errors:
        return np.ones(len(forecast_days))
    best_model = np.mean(errors, axis=0).argmin()
    best_errors = np.array(errors)[:, best_model]
    typical_error = max(
        np.quantile(best_errors, 2 / 3), np.quantile(best_errors[:LATEST_TESTS], 2 / 3)
    )
    deviation = _compute_candidate_factors(days, values, forecast_days)[best_model] - 1
    noise_ratio = _safe_divide(
        (NOISE_STANDARD_ERRORS * typical_error) ** 2, deviation**2
    )
    return 1 + deviation * np.maximum(1 - noise_ratio, 0)


def _compute_candidate_factors(
    days: np.ndarray, values: np.ndarray, forecast_days: np.ndarray
) -> np.ndarray:
    """Compute daily factors for each of the ``LEVEL_SPANS``, with and without seasonality."""
    age_days = days[-1] - days
    baseline = _weekday_means(days, values)[days % 7]
    # Merge a partial first year into the next, so its seasonality is not mistaken for its level.
    year = np.minimum(age_days // 365, max((age_days[0] + 30) // 365, 1) - 1)
    yearly_baseline = (
        baseline
        * _safe_divide(np.bincount(year, values), np.bincount(year, baseline))[year]
    )
    month = _month(days)
    prior = SEASON_PRIOR_DAYS * values.mean()
    seasonal_index = _safe_divide(
        np.bincount(month, values, 12) + prior,
        np.bincount(month, yearly_baseline, 12) + prior,
    )
    lookback_masks = age_days < np.array(LEVEL_SPANS)[:, None]

    def compute_factors(monthly_index: np.ndarray) -> np.ndarray:
        level = _safe_divide(
            lookback_masks @ values, lookback_masks @ (baseline * monthly_index[month])
        )
        return np.outer(level, monthly_index[_month(forecast_days)])

    return np.vstack([compute_factors(seasonal_index), compute_factors(np.ones(12))])


def _weekday_means(days: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.bincount(days % 7, values, 7) / np.bincount(days % 7, minlength=7).clip(
        min=1
    )


def _month(days: np.ndarray) -> np.ndarray:
    return days.astype("datetime64[D]").astype("datetime64[M]").astype(int) % 12


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.ones(denominator.shape), where=denominator > 0
    )
