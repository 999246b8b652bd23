"""Production forecast model: a piecewise-linear trend plus weekday effects, fitted per coin.

This is the additive model of Taylor and Letham, "Forecasting at Scale" (2018): candidate
changepoints lie on a grid over the whole history, and a sparse prior keeps most slope changes at
zero. Yearly seasonality is optional. The noise is autoregressive rather than independent, because
deviations from the trend persist for days. Forecasts therefore start near the last price, and
short-term drift is not mistaken for a new trend.

Spark aggregates the samples into one series per coin, with at most one entry per day. Tasks fit
batches of series and return one small model row per coin; forecasts, prediction intervals and
changepoints are then computed as expressions over those rows.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    date_sub,
    datediff,
    element_at,
    pandas_udf,
    unix_date,
)

from tickloom.models.horizon import (
    HORIZON_DAYS,
    MIN_PRICED_DAYS,
    build_band_exprs,
    with_forecast_dates,
)
from tickloom.operators.bars import drop_null_prices
from tickloom.operators.smoothing import pack_series
from tickloom.schemas import DAY_KEY
from tickloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

MODEL_SCHEMA = """
    last_day INT, last_price DOUBLE, level DOUBLE, slope DOUBLE, weekday_effects ARRAY<DOUBLE>,
    has_yearly BOOLEAN, yearly_terms ARRAY<DOUBLE>,
    change_days ARRAY<INT>, slope_changes ARRAY<DOUBLE>,
    last_residual DOUBLE, persistence DOUBLE,
    noise_variance DOUBLE, noise_growth DOUBLE, slope_variance DOUBLE, change_variance DOUBLE
"""

_BAND_EXPRS = build_band_exprs("hypot(noise_sd, trend_sd)")

# Shrink uncertain slopes in forecasts: a slope equal to two standard errors is halved.
_SLOPE_SHRINKAGE_EXPR = (
    "coalesce(try_divide(slope * slope, slope * slope + 4 * slope_variance), 0)"
)

# Yearly seasonality uses a few Fourier terms. Separating it from trend changes takes two years of data.
_YEARLY_FREQUENCIES = 2 * np.pi * np.arange(1, 4) / 365.25
_YEARLY_SPAN_DAYS = 730

# Coefficients are laid out as level, slope, weekday effects, yearly terms and slope changes.
_WEEKDAY_TERMS = slice(2, 9)
_YEARLY_TERMS = slice(9, 9 + 2 * len(_YEARLY_FREQUENCIES))
_CHANGEPOINT_TERMS = slice(_YEARLY_TERMS.stop, None)

# A changepoint needs a week of rows, and must move the trend by 1% of the max price over the history.
_ROWS_PER_CHANGEPOINT = 7
_NEGLIGIBLE_CHANGE = 0.01
_ONE_WAY_SHARE = 0.6

# Noise is estimated from all residuals, exponentially weighted with this half-life in rows.
_NOISE_HALF_LIFE = 30
# Level, slope and weekday effects use about three degrees of freedom.
_FIXED_TERMS = 3
_MAX_PERSISTENCE = 0.999

# The iteration count is fixed, so a coin's model cannot depend on the other coins in its batch.
_ITERATIONS = 14
_PRUNING_ITERATIONS = 3
_COINS_PER_SOLVE = 128


@dataclass(frozen=True)
class TrendSettings:
    """Settings for trend flexibility and the minimum history required per coin.

    Up to ``changepoints`` candidate dates are spread over the history. A slope change is retained
    if its magnitude is at least ``evidence`` standard errors. ``yearly`` enables yearly seasonality
    for histories of two years or more.
    """

    changepoints: int = 32
    evidence: float = 2.5
    min_days: int = MIN_PRICED_DAYS
    yearly: bool = False

    def __post_init__(self) -> None:
        if self.min_days < 4:
            raise ValueError("a trend with a band needs at least 4 priced days")


DEFAULT_TREND_SETTINGS = TrendSettings()
YEARLY_TREND_SETTINGS = TrendSettings(yearly=True)


def fit_trends(
    prices: DataFrame,
    settings: TrendSettings = DEFAULT_TREND_SETTINGS,
    holdout_days: int = 0,
) -> DataFrame:
    """Return one model row per coin with enough priced days before its last ``holdout_days``.

    Model parameters are in units of price and days. The ``date`` and ``price`` arrays hold the
    full series; the first ``known`` elements are the training data.
    """

    @pandas_udf(MODEL_SCHEMA)
    def fit(days: pd.Series, values: pd.Series) -> pd.DataFrame:
        series = list(zip(days, values))
        offsets = range(0, len(series), _COINS_PER_SOLVE)
        batches = (
            _fit_coins(series[i : i + _COINS_PER_SOLVE], settings) for i in offsets
        )
        return pd.DataFrame([model for batch in batches for model in batch])

    holdout_range = (
        f"sequence(array_max(day) + 1 - {holdout_days:d}, array_max(day) + 1)"
    )
    train_size = f"size(day) - size(array_intersect(day, {holdout_range}))"
    # Mark the UDF as nondeterministic so the optimizer does not duplicate it into downstream filters.
    model = fit.asNondeterministic()(
        *(F.slice(name, 1, "known") for name in ("day", "price"))
    )
    return (
        pack_series(
            drop_null_prices(prices).withColumn("day", unix_date("date")),
            ["day", "price"],
        )
        .withColumn("known", F.expr(train_size))
        .where(col("known") >= settings.min_days)
        .withColumn("model", model)
        .select("coin_id", "date", "price", "known", "model.*")
        .withColumn("last_date", date_from_unix_date("last_day"))
    )


def _build_component_exprs() -> dict[str, str]:
    """Build SQL for trend and seasonality at a signed offset of ``step`` days from the last date."""
    day = "(last_day + step)"
    hinge_fn = f"(at, change) -> change * greatest(at - {day}, 0)"
    hinge_terms = f"zip_with(change_days, slope_changes, {hinge_fn})"
    fourier_terms = [
        f"{fn}({freq}D * {day})"
        for fn in ("sin", "cos")
        for freq in _YEARLY_FREQUENCIES
    ]
    return {
        "trend": f"""
            level + IF(
                step >= 0,
                {_SLOPE_SHRINKAGE_EXPR} * slope * step,
                aggregate({hinge_terms}, slope * step, (total, bend) -> total + bend)
            )
        """,
        "weekly": f"weekday_effects[pmod({day}, 7)]",
        "yearly": " + ".join(
            f"yearly_terms[{i}] * {term}" for i, term in enumerate(fourier_terms)
        ),
    }


def with_prediction(models: DataFrame) -> DataFrame:
    """Add ``price_pred`` and its uncertainty, ``step`` days after each model's last date.

    ``noise_sd`` is the standard deviation of prices around the trend. ``trend_sd`` is that of the
    trend itself. It combines slope uncertainty with future changepoints, which are assumed to match
    past ones in frequency and magnitude and whose variance grows with the cube of the horizon.
    """
    return models.selectExpr(
        "*",
        f"{' + '.join(_build_component_exprs().values())} + last_residual * pow(persistence, step) AS price_pred",
        "sqrt(noise_variance + noise_growth * (step - 1)) AS noise_sd",
        "sqrt(slope_variance * pow(step, 2) + change_variance * pow(step, 3) / 3) AS trend_sd",
    )


def trend_forecast(
    prices: DataFrame,
    horizon: int = HORIZON_DAYS,
    settings: TrendSettings = DEFAULT_TREND_SETTINGS,
) -> DataFrame:
    """Forecast each coin's prices with an 80% prediction interval covering noise and trend changes."""
    return with_prediction(
        with_forecast_dates(fit_trends(prices, settings), horizon)
    ).selectExpr(
        "coin_id",
        "forecast_date",
        "step AS horizon_days",
        *_BAND_EXPRS,
        "noise_sd",
        "trend_sd",
    )


def decompose_prices(
    prices: DataFrame,
    horizon: int = HORIZON_DAYS,
    settings: TrendSettings = YEARLY_TREND_SETTINGS,
) -> DataFrame:
    """Decompose each coin's price history and forecast into trend, weekly and yearly components."""
    future_dates = (
        f"transform(sequence(1, {horizon:d}), step -> date_add(last_date, step))"
    )
    days = (
        fit_trends(prices, settings)
        .withColumn("days", F.expr(f"arrays_zip(concat(date, {future_dates}), price)"))
        .selectExpr(
            "* EXCEPT (date, price, days)", "inline_outer(days) AS (date, price)"
        )
        .withColumn("step", datediff("date", "last_date"))
    )
    component_exprs = (
        f"{expr} AS {name}" for name, expr in _build_component_exprs().items()
    )
    components = days.selectExpr(*DAY_KEY, "price", "has_yearly", *component_exprs)
    return components.selectExpr("*", "trend + weekly + yearly AS price_pred")


def changepoints(models: DataFrame) -> DataFrame:
    """Return each trend's changepoint dates with the slopes before and after, in price per day."""
    later_changes = "slice(slope_changes, position + 2, size(slope_changes))"
    later_changes_sum = (
        f"aggregate({later_changes}, 0D, (total, change) -> total + change)"
    )
    return (
        models.selectExpr("*", "posexplode(slope_changes) AS (position, slope_change)")
        .withColumn("slope_after", F.expr(f"slope - {later_changes_sum}"))
        .selectExpr(
            "coin_id",
            "date_from_unix_date(change_days[position]) AS changepoint_date",
            "slope_after - slope_change AS slope_before",
            "slope_after",
            "slope_change",
        )
    )


def backtest(
    prices: DataFrame,
    horizon: int = HORIZON_DAYS,
    settings: TrendSettings = DEFAULT_TREND_SETTINGS,
) -> DataFrame:
    """Return actual prices and out-of-sample forecasts for each coin's last ``horizon`` days."""
    holdout = (
        fit_trends(prices, settings, horizon)
        .withColumn("cutoff", date_sub(element_at("date", -1), horizon))
        .withColumn(
            "days", F.expr("slice(arrays_zip(date, price), known + 1, size(date))")
        )
        .selectExpr("* EXCEPT (date, price, days)", "inline_outer(days)")
        .withColumn("horizon_days", datediff("date", "cutoff"))
    )
    return with_prediction(
        holdout.withColumn("step", datediff("date", "last_date"))
    ).selectExpr(
        *DAY_KEY, "horizon_days", "price", "last_price AS naive_pred", *_BAND_EXPRS
    )


class _Regression:
    """Design matrix and target for one coin, with time scaled to [-1, 0] and prices max-abs scaled."""

    def __init__(
        self, days: np.ndarray, prices: np.ndarray, settings: TrendSettings
    ) -> None:
        self.days, self.prices = days, prices
        self.span = float(days[-1] - days[0])
        self.scale = np.abs(prices).max() or 1.0
        self.has_yearly = settings.yearly and self.span >= _YEARLY_SPAN_DAYS
        self.rows = np.zeros(
            (len(days), _CHANGEPOINT_TERMS.start + settings.changepoints + 1)
        )
        self.rows[:, 0], self.rows[:, 1] = 1, (days - days[-1]) / self.span
        self.rows[:, _WEEKDAY_TERMS] = days[:, None] % 7 == np.arange(7)
        if self.has_yearly:
            angles = np.outer(days, _YEARLY_FREQUENCIES)
            self.rows[:, _YEARLY_TERMS] = np.hstack([np.sin(angles), np.cos(angles)])
        self.rows[:, -1] = (prices - prices[-1]) / self.scale

        last_knot = max(len(days) - 1 - _ROWS_PER_CHANGEPOINT, 0)
        knot_count = min(settings.changepoints, last_knot // _ROWS_PER_CHANGEPOINT)
        self.allow_bends_at(np.linspace(0, last_knot, knot_count + 1)[1:])

    def allow_bends_at(self, positions: np.ndarray) -> None:
        """Place knots at ``positions`` and rebuild the hinge features.

        Each hinge is nonzero only before its knot, so level and slope refer to the last day.
        """
        self.knots = positions.round().astype(int)
        time = self.rows[:, 1]
        hinges = self.rows[:, _CHANGEPOINT_TERMS.start : -1]
        hinges[:] = 0
        hinges[:, : len(self.knots)] = np.maximum(time[self.knots] - time[:, None], 0)

    def sharpen(self, coefficients: np.ndarray) -> bool:
        """Keep and refine only the knots that are active in a fit; return whether there were any.

        A changepoint between two knots is spread over the neighbouring knots. Adjacent knots whose
        slope changes mostly share a sign are therefore merged into one, at the intersection of the
        segments on either side.
        """
        changes = coefficients[_CHANGEPOINT_TERMS]
        active = np.flatnonzero(np.abs(changes) >= _NEGLIGIBLE_CHANGE)
        if not len(active):
            return False
        positions = []
        for run in np.split(active, np.flatnonzero(np.diff(active) > 1) + 1):
            knots, deltas = self.knots[run], changes[run]
            if (
                len(run) > 1
                and abs(deltas.sum()) >= _ONE_WAY_SHARE * np.abs(deltas).sum()
            ):
                intersection = (knots * deltas).sum() / deltas.sum()
                positions.append(min(max(intersection, knots[0]), knots[-1]))
            else:
                positions.extend(knots)
        self.allow_bends_at(np.array(positions))
        self._settle()
        return True

    def _settle(self) -> None:
        """Refit with a jump at each knot and move it to where the segments intersect (Muggeo, 2003)."""
        knot_count = len(self.knots)
        time = self.rows[:, 1]
        features = self.rows[:, 1 : _CHANGEPOINT_TERMS.start + knot_count]
        design = np.column_stack([features, time[:, None] < time[self.knots]])
        solution = np.linalg.lstsq(
            design.T @ design, design.T @ self.rows[:, -1], rcond=None
        )[0]
        changes, jumps = solution[-2 * knot_count :].reshape(2, -1)
        shifts = len(time) * jumps * changes / (changes**2 + 1e-18)
        new_knots = self.knots + shifts.clip(
            -_ROWS_PER_CHANGEPOINT, _ROWS_PER_CHANGEPOINT
        )
        self.allow_bends_at(np.unique(new_knots.round().clip(2, len(time) - 3)))

    def moments(self) -> np.ndarray:
        """Return the cross-product matrices of all rows, lag-1 row pairs and interior rows."""
        lag_moments = self.rows[1:].T @ self.rows[:-1]
        inner = self.rows[1:-1]
        return np.stack(
            [
                self.rows.T @ self.rows,
                (lag_moments + lag_moments.T) / 2,
                inner.T @ inner,
            ]
        )

    def model(
        self, coefficients: np.ndarray, persistence: float, slope_leverage: float
    ) -> dict:
        """Return the model row in units of price and days, with zero-mean weekday effects."""
        row_count = len(self.days)
        slope_scale = self.scale / self.span
        changes = coefficients[_CHANGEPOINT_TERMS][: len(self.knots)]
        weekdays = coefficients[_WEEKDAY_TERMS]
        is_active = np.abs(changes) >= _NEGLIGIBLE_CHANGE
        residuals = (self.rows[:, -1] - self.rows[:, :-1] @ coefficients) * self.scale
        term_count = _FIXED_TERMS + is_active.sum()

        def estimate_error_variance(steps: int) -> float:
            errors = residuals[steps:] - persistence**steps * residuals[:-steps]
            weights = 0.5 ** (np.arange(len(errors))[::-1] / _NOISE_HALF_LIFE)
            return (
                np.average(errors**2, weights=weights)
                * row_count
                / (row_count - term_count)
            )

        max_steps = min(7, row_count // 2)
        one_step_variance = estimate_error_variance(1)
        return {
            "last_day": self.days[-1],
            "last_price": self.prices[-1],
            "level": self.prices[-1] + (coefficients[0] + weekdays.mean()) * self.scale,
            "slope": coefficients[1] * slope_scale,
            "weekday_effects": (weekdays - weekdays.mean()) * self.scale,
            "has_yearly": self.has_yearly,
            "yearly_terms": coefficients[_YEARLY_TERMS] * self.scale,
            "change_days": self.days[self.knots[is_active]],
            "slope_changes": changes[is_active] * slope_scale,
            "last_residual": residuals[-1],
            "persistence": persistence,
            "noise_variance": one_step_variance,
            "noise_growth": max(
                estimate_error_variance(max_steps) - one_step_variance, 0.0
            )
            / (max_steps - 1),
            "slope_variance": one_step_variance
            * max(slope_leverage, 0.0)
            / self.span**2,
            "change_variance": np.sum((changes * slope_scale) ** 2) / self.span,
        }


def _fit_coins(
    series: list[tuple[np.ndarray, np.ndarray]], settings: TrendSettings
) -> list[dict]:
    """Fit every coin on the knot grid, then refit those with changepoints on their refined knots."""
    regressions = [_Regression(*history, settings) for history in series]
    fits = _solve_regressions(regressions, settings.evidence)
    to_refit = [
        regression
        for regression in regressions
        if regression.sharpen(fits[regression][0])
    ]
    if to_refit:
        fits |= _solve_regressions(to_refit, settings.evidence)
    return [regression.model(*fits[regression]) for regression in regressions]


def _solve_regressions(
    regressions: list[_Regression], z_threshold: float
) -> dict[_Regression, tuple[np.ndarray, float, float]]:
    """Return each coin's coefficients, AR(1) persistence and slope variance per unit noise variance.

    Each iteration is a ridge regression on rows whitened by the current persistence (the
    Prais-Winsten transform). Adaptive penalties, inversely proportional to each squared slope
    change, drive insignificant changes to zero (Frommlet and Nuel, 2016). Seasonal terms are shrunk
    according to their noise-to-signal ratio.
    """
    full_moments, lag_moments, inner_moments = np.stack(
        [reg.moments() for reg in regressions], axis=1
    )
    row_counts = np.array([len(reg.days) for reg in regressions])
    feature_count = full_moments.shape[1] - 1
    penalty = np.full((len(row_counts), feature_count), 1e-6)
    penalty[:, : _WEEKDAY_TERMS.start] = 0
    persistence = np.zeros(len(row_counts))
    # Update the matrices in place, because reallocating them takes longer than filling them.
    whitened, system = np.zeros_like(full_moments), np.zeros(
        (len(regressions), feature_count, feature_count)
    )
    buffer = np.empty_like(full_moments)
    diagonal = np.einsum("cii->ci", system)

    for remaining in reversed(range(_ITERATIONS)):
        rho = persistence[:, None, None]
        np.subtract(
            full_moments, np.multiply(2 * rho, lag_moments, out=whitened), out=whitened
        )
        whitened += np.multiply(rho**2, inner_moments, out=buffer)
        system[:] = whitened[:, :-1, :-1]
        diagonal += penalty
        coefficients = np.linalg.solve(system, whitened[:, :-1, -1:])[:, :, 0]

        residual_weights = np.column_stack([-coefficients, np.ones(len(row_counts))])[
            :, :, None
        ]
        rss, lag_products, whitened_rss = (
            np.sum(residual_weights * (matrix @ residual_weights), axis=(1, 2)).clip(0)
            for matrix in (full_moments, lag_moments, whitened)
        )
        abs_changes = np.abs(coefficients[:, _CHANGEPOINT_TERMS])

        # Each fitted term absorbs some low-frequency noise, biasing the autocorrelation downwards.
        term_counts = _FIXED_TERMS + np.sum(abs_changes >= _NEGLIGIBLE_CHANGE, axis=1)
        autocorr = lag_products / (rss + 1e-12)
        persistence = np.minimum(
            autocorr + 3 * term_counts * (1 + autocorr) / row_counts, _MAX_PERSISTENCE
        )

        noise_variance = (
            whitened_rss / np.maximum(row_counts - _WEEKDAY_TERMS.stop + 1, 1)
        )[:, None]
        weekday_variance = np.mean(
            coefficients[:, _WEEKDAY_TERMS] ** 2, axis=1, keepdims=True
        )
        penalty[:, _WEEKDAY_TERMS] = 1e-6 + noise_variance / (weekday_variance + 1e-18)
        yearly_variance = np.mean(
            coefficients[:, _YEARLY_TERMS].reshape(len(row_counts), 2, -1) ** 2, axis=1
        )
        penalty[:, _YEARLY_TERMS] = 1e-9 + noise_variance / (
            np.tile(yearly_variance, 2) + 1e-18
        )
        penalty[:, _CHANGEPOINT_TERMS] = 1e-9 + noise_variance * (
            z_threshold / 2
        ) ** 2 / (abs_changes**2 + 1e-18)
        if remaining <= _PRUNING_ITERATIONS:
            penalty[:, _CHANGEPOINT_TERMS][abs_changes < _NEGLIGIBLE_CHANGE] = 1e12

    return dict(
        zip(regressions, zip(coefficients, persistence, np.linalg.inv(system)[:, 1, 1]))
    )
