"""Monthly demand forecasts for every customer-product series at once.

A series is the monthly summed quantity of one (client, product) pair;
months without a purchase are absent, not zero.  Series with fewer than two
months are not forecast (``series_status``).

The forecast calendar holds every history month (stamped at its first day)
plus ``periods`` future dates.  With ``anchor="month_end"`` the future dates
are the last day of the last history month and of the following months, so
the first future date falls inside the last observed month; with
``anchor="month_start"`` they are the first days of the next months.

Models:

* ``"additive"`` (default): a level, a trend whose slope may bend at every month
  and, with two years of history, a yearly season.  It is a Gaussian process
  (Rasmussen and Williams, 2006): how strong trend and season are against the
  noise is averaged over a grid of strengths, each weighted by how well it
  explains the history.  Short or noisy series so stay near their mean instead of
  running off along a chance slope.  The 80% interval is exact for this model and
  covers noise, the error of the fit and future bends.  The fit runs in NumPy
  inside ``mapInArrow``: each series is first collected into one row (its length
  is bounded by the number of months, not by the number of lines), and the series
  of equal length in an Arrow batch are fitted together.
* ``"linear"``: least squares on the day number, computed with
  ``regr_slope`` / ``regr_intercept`` entirely in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.session import ship_library

PERIODS = 3
MIN_MONTHS = 2
YEAR_DAYS = 365.25
# Normal quantile at 0.9: the upper end of an 80% interval.
QUANTILE = 1.2815515655446004
# Monthly history tells at most six waves a year apart.
YEARLY_WAVES = 6
# Tried strengths of trend (per year) and season, in standard deviations of the noise.
TREND_STRENGTHS = [0, 0.3, 1, 3, 10, 30, 100]
SEASON_STRENGTHS = [0, 0.3, 1, 3, 10]
# Variance that a year of bends adds to the slope, against that of the slope itself.
BENDING = 0.1
# Observations that the spread of a series counts for in its noise variance.
SPREAD_WEIGHT = 0.7
# Covariances that a task holds at once, over all series and models fitted together.
VALUES_AT_ONCE = 250_000

FORECAST = "forecast"
TOO_SHORT = "too_short"

FORECAST_SCHEMA = (
    "client_name string, product string, ds date, kind string, y double, "
    "trend double, yhat double, yhat_lower double, yhat_upper double"
)


def series_status(monthly: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    """Per (client, product): number of months, first and last month, forecast or too_short."""
    return monthly.groupBy(S.CLIENT, S.PRODUCT).agg(
        F.count(F.lit(1)).cast("long").alias("months"),
        F.min(S.YEAR_MONTH).alias("first_month"),
        F.max(S.YEAR_MONTH).alias("last_month"),
    ).withColumn("status", F.when(F.col("months") >= min_months, F.lit(FORECAST)).otherwise(F.lit(TOO_SHORT)))


def series_of(monthly: DataFrame, client: str, product: str) -> DataFrame:
    """The monthly history of one customer-product pair (a filter; Catalyst pushes it into the scan)."""
    return monthly.where((F.col(S.CLIENT) == F.lit(client)) & (F.col(S.PRODUCT) == F.lit(product)))


def _future_dates(last_month, periods: int, anchor: str):
    steps = F.sequence(F.lit(0), F.lit(periods - 1))
    if anchor == "month_end":
        return F.transform(steps, lambda i: F.last_day(F.add_months(last_month, i)))
    if anchor == "month_start":
        return F.transform(steps, lambda i: F.add_months(last_month, i + 1))
    raise ValueError("anchor must be 'month_end' or 'month_start'")


def series_arrays(monthly: DataFrame, min_months: int = MIN_MONTHS, periods: int = PERIODS, anchor: str = "month_end") -> DataFrame:
    """One row per forecastable series: sorted history (ds, y) and the future dates."""
    grouped = monthly.groupBy(S.CLIENT, S.PRODUCT).agg(
        F.array_sort(F.collect_list(F.struct(F.col(S.YEAR_MONTH).alias("ds"), F.col(S.QUANTITY).alias("y")))).alias(
            "history"
        )
    )
    long_enough = grouped.where(F.size("history") >= min_months)
    last = F.element_at(F.col("history"), -1).getField("ds")
    return long_enough.withColumn("future", _future_dates(last, periods, anchor))


def forecast_calendar(monthly: DataFrame, periods: int = PERIODS, anchor: str = "month_end") -> DataFrame:
    """History months (kind history, y) plus future dates (kind future, y null) per forecastable series."""
    arrays = series_arrays(monthly, periods=periods, anchor=anchor)
    history = arrays.select(S.CLIENT, S.PRODUCT, F.inline("history")).select(
        S.CLIENT, S.PRODUCT, "ds", F.lit("history").alias("kind"), F.col("y").cast("double").alias("y")
    )
    future = arrays.select(S.CLIENT, S.PRODUCT, F.explode("future").alias("ds")).select(
        S.CLIENT, S.PRODUCT, "ds", F.lit("future").alias("kind"), F.lit(None).cast("double").alias("y")
    )
    return history.unionByName(future)


def _has_season(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether a history between two day numbers is long enough to tell a yearly season."""
    return (last - first) / YEAR_DAYS >= 2


def fit_alike(days: np.ndarray, y: np.ndarray, future: np.ndarray) -> tuple[np.ndarray, ...]:
    """Fit many series of equal length at once: (trend, yhat, lower, upper) for history + future.

    Every array has one row per series.  ``days`` and ``future`` are day numbers, ``y``
    has two values or more.  Either all of the series can have a season or none.
    """
    dates, n = np.concatenate([days, future], axis=1), days.shape[1]
    t = (dates - days[:, :1]) / YEAR_DAYS

    # Covariance of any two dates under a trend and a season of strength 1.
    times = np.sort(t, axis=1)
    bends = np.maximum(t[:, :, None] - times[:, None, :-1], 0) * np.sqrt(BENDING * np.diff(times))[:, None]
    trend_cov = (t[:, :, None] * t[:, None] + bends @ bends.transpose(0, 2, 1))[:, None]
    seasons = SEASON_STRENGTHS if _has_season(days[0, 0], days[0, -1]) else [0]

    # One model per pair of strengths; all are fitted at once along the second axis.
    trend, season = (g.reshape(-1, 1, 1) for g in np.meshgrid(TREND_STRENGTHS, seasons))
    cov = trend**2 * trend_cov
    if len(seasons) > 1:
        waves = np.arange(1, YEARLY_WAVES + 1)
        angles = 2 * np.pi * t[..., None] * waves
        swings = np.concatenate([np.cos(angles), np.sin(angles)], axis=2) * np.tile(1 / waves, 2) / np.sqrt((1 / waves**2).sum())
        cov = cov + season**2 * (swings @ swings.transpose(0, 2, 1))[:, None]
    observed = np.eye(n) + cov[..., :n, :n]
    inverse = np.linalg.inv(observed)
    total = inverse.sum(axis=(2, 3))
    level = (inverse.sum(axis=3) @ y[..., None])[..., 0] / total
    resid = y[:, None] - level[..., None]
    weights = inverse @ resid[..., None]

    spread = np.maximum(np.var(y, axis=1, ddof=1), 1e-8 * np.maximum(np.abs(y).max(axis=1), 1.0) ** 2)
    freedom = SPREAD_WEIGHT + n - 1
    noise = (SPREAD_WEIGHT * spread[:, None] + (resid * weights[..., 0]).sum(axis=2)) / freedom

    # Share of each model: its likelihood, with less trust in strong effects beforehand.
    score = -0.5 * (np.linalg.slogdet(observed)[1] + np.log(total) + freedom * np.log(noise))
    score -= np.log1p(trend).ravel() + np.log1p(season).ravel()
    share = np.exp(score - score.max(axis=1, keepdims=True))
    share = (share / share.sum(axis=1, keepdims=True))[:, None]

    cross = cov[..., :n]
    fitted = level[..., None] + (cross @ weights)[..., 0]
    fitted_trend = level[..., None] + (trend**2 * (trend_cov[..., :n] @ weights))[..., 0]
    known = cross @ inverse
    variance = 1 + np.diagonal(cov, axis1=2, axis2=3) - (known * cross).sum(axis=3)
    variance += (1 - known.sum(axis=3)) ** 2 / total[..., None]
    yhat = share @ fitted
    sigma = np.sqrt(share @ (noise[..., None] * variance + (fitted - yhat) ** 2))[:, 0]
    # The noise is itself an estimate: widen to Student's t (its expansion in 1 / freedom).
    z = QUANTILE
    half = z * sigma * (1 + (z**2 + 1) / (4 * freedom) + (5 * z**4 + 16 * z**2 + 3) / (96 * freedom**2))
    return (share @ fitted_trend)[:, 0], yhat[:, 0], yhat[:, 0] - half, yhat[:, 0] + half


def fit_additive(ds: np.ndarray, y: np.ndarray, future: np.ndarray):
    """Fit one series and return (dates, trend, yhat, lower, upper) for history + future.

    ``ds`` and ``future`` are numpy datetime64[D] arrays; ``y`` is float and has
    two values or more.
    """
    fitted = fit_alike(ds.astype("int64")[None], y[None], future.astype("int64")[None])
    return np.concatenate([ds, future]), *(values[0] for values in fitted)


_EPOCH = "1970-01-01"


def _lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values of a list column, and where each row's begin and how many they are."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), np.cumsum(lengths) - lengths, lengths


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit the series of each Arrow batch, those of equal length together; dates travel as day numbers."""
    for batch in batches:
        if not batch.num_rows:
            continue
        days, start, months = _lists(batch.column("days"))
        ys = _lists(batch.column("ys"))[0]
        future, future_start, periods = _lists(batch.column("future_days"))
        shapes = np.stack([months, periods, _has_season(days[start], days[start + months - 1])], axis=1)
        kinds, kind = np.unique(shapes, axis=0, return_inverse=True)
        for k, (n, ahead, season) in enumerate(kinds):
            alike = np.flatnonzero(kind.ravel() == k)
            models = len(TREND_STRENGTHS) * (len(SEASON_STRENGTHS) if season else 1)
            at_once = max(1, VALUES_AT_ONCE // (models * (n + ahead) ** 2))
            for first in range(0, len(alike), at_once):
                rows = alike[first : first + at_once]
                at = start[rows, None] + np.arange(n)
                later = future[future_start[rows, None] + np.arange(ahead)]
                y = np.concatenate([ys[at], np.full(later.shape, np.nan)], axis=1)
                fitted = fit_alike(days[at], ys[at], later)
                series = pa.array(np.repeat(rows, n + ahead))
                values = dict(zip(("y", "trend", "yhat", "yhat_lower", "yhat_upper"), (y, *fitted)))
                yield pa.RecordBatch.from_pydict(
                    {
                        S.CLIENT: batch.column(S.CLIENT).take(series),
                        S.PRODUCT: batch.column(S.PRODUCT).take(series),
                        "day": pa.array(np.concatenate([days[at], later], axis=1).ravel().astype("int64")),
                        "is_history": pa.array(np.tile(np.arange(n + ahead) < n, len(rows))),
                        # What cannot be computed is null.
                        **{name: pa.array(v.ravel(), from_pandas=True) for name, v in values.items()},
                    }
                )


FIT_SCHEMA = (
    "client_name string, product string, day long, is_history boolean, y double, "
    "trend double, yhat double, yhat_lower double, yhat_upper double"
)


def _linear_forecast(arrays: DataFrame) -> DataFrame:
    """Least-squares line on the day number per series, in Spark SQL."""
    cal = arrays.select(S.CLIENT, S.PRODUCT, F.inline("history"), "future")
    day = F.datediff(F.col("ds"), F.lit("1970-01-01").cast("date")).cast("double")
    fits = cal.groupBy(S.CLIENT, S.PRODUCT).agg(
        F.regr_slope(F.col("y").cast("double"), day).alias("_b"),
        F.regr_intercept(F.col("y").cast("double"), day).alias("_a"),
        F.regr_count(F.col("y").cast("double"), day).alias("_n"),
        F.first("future").alias("future"),
        F.collect_list(F.struct("ds", F.col("y").cast("double").alias("y"))).alias("history"),
    )
    hist = fits.select(S.CLIENT, S.PRODUCT, "_a", "_b", F.inline("history"), F.lit("history").alias("kind"))
    fut = fits.select(
        S.CLIENT, S.PRODUCT, "_a", "_b", F.explode("future").alias("ds"),
        F.lit(None).cast("double").alias("y"), F.lit("future").alias("kind"),
    )
    both = hist.unionByName(fut)
    yhat = F.col("_a") + F.col("_b") * F.datediff(F.col("ds"), F.lit("1970-01-01").cast("date")).cast("double")
    with_fit = both.withColumn("yhat", yhat)
    resid = with_fit.where(F.col("kind") == "history").groupBy(S.CLIENT, S.PRODUCT).agg(
        F.sqrt(F.avg(F.pow(F.col("y") - F.col("yhat"), 2))).alias("_sd")
    )
    return with_fit.join(resid, [S.CLIENT, S.PRODUCT]).select(
        S.CLIENT, S.PRODUCT, "ds", "kind", "y",
        F.col("yhat").alias("trend"), "yhat",
        (F.col("yhat") - F.lit(QUANTILE) * F.col("_sd")).alias("yhat_lower"),
        (F.col("yhat") + F.lit(QUANTILE) * F.col("_sd")).alias("yhat_upper"),
    )


def forecast_demand(
    monthly: DataFrame, periods: int = PERIODS, model: str = "additive", anchor: str = "month_end"
) -> DataFrame:
    """Fitted and future values with an 80% interval for every series with >= 2 months.

    One row per (client, product, ds): kind (history or future), y (history
    only), trend, yhat, yhat_lower, yhat_upper.  Forecasts are not clipped at 0.
    """
    arrays = series_arrays(monthly, periods=periods, anchor=anchor)
    if model == "linear":
        return _linear_forecast(arrays)
    if model != "additive":
        raise ValueError("model must be 'additive' or 'linear'")
    return fit_series(arrays)


def fit_series(arrays: DataFrame) -> DataFrame:
    """The additive model fitted to each series of ``arrays`` (see :func:`series_arrays`)."""
    spark = arrays.sparkSession
    ship_library(spark)
    # Fitting is CPU-bound while the series table is small in bytes, so the
    # series are spread round-robin over a fixed number of tasks (adaptive
    # execution would otherwise coalesce the grouped series into very few).
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    epoch = F.lit(_EPOCH).cast("date")
    compact = arrays.select(
        S.CLIENT,
        S.PRODUCT,
        F.transform("history", lambda h: F.datediff(h.getField("ds"), epoch)).alias("days"),
        F.transform("history", lambda h: h.getField("y").cast("double")).alias("ys"),
        F.transform("future", lambda d: F.datediff(d, epoch)).alias("future_days"),
    )
    fitted = compact.repartition(tasks).mapInArrow(_fit_batches, FIT_SCHEMA)
    return fitted.select(
        S.CLIENT,
        S.PRODUCT,
        F.date_add(epoch, F.col("day").cast("int")).alias("ds"),
        F.when(F.col("is_history"), F.lit("history")).otherwise(F.lit("future")).alias("kind"),
        F.when(F.col("is_history"), F.col("y")).alias("y"),
        "trend",
        "yhat",
        "yhat_lower",
        "yhat_upper",
    )


HELD_OUT_MONTHS = 3


def forecast_accuracy(monthly: DataFrame, held_out: int = HELD_OUT_MONTHS) -> DataFrame:
    """How well each series' last months are forecast from the months before them.

    Series with at least ``MIN_MONTHS + held_out`` months take part.  Per series:
    mean absolute and root mean squared error over the held-out months, how many
    of them the interval covers, and the mean absolute error of predicting the
    mean of the fitted months instead.
    """
    series = series_arrays(monthly, MIN_MONTHS + held_out)
    fit_months = F.size("history") - held_out
    later = F.slice("history", fit_months + 1, held_out)
    split = series.select(
        S.CLIENT,
        S.PRODUCT,
        F.slice("history", F.lit(1), fit_months).alias("history"),
        F.transform(later, lambda month: month["ds"]).alias("future"),
    )
    actual = monthly.select(S.CLIENT, S.PRODUCT, F.col(S.YEAR_MONTH).alias("ds"), F.col(S.QUANTITY).alias("actual"))
    compared = fit_series(split).join(actual, [S.CLIENT, S.PRODUCT, "ds"])
    future = F.col("kind") == "future"
    error = F.when(future, F.abs(F.col("yhat") - F.col("actual")))
    scored = compared.groupBy(S.CLIENT, S.PRODUCT).agg(
        F.count("y").alias("fit_months"),
        F.avg(error).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.count_if(future & F.col("actual").between(F.col("yhat_lower"), F.col("yhat_upper"))).alias("covered"),
        F.avg("y").alias("mean"),
        F.collect_list(F.when(future, F.col("actual"))).alias("later"),
    )
    misses = F.transform("later", lambda quantity: F.abs(quantity - F.col("mean")))
    baseline = F.aggregate(misses, F.lit(0.0), lambda total, miss: total + miss) / held_out
    # Equal errors may differ in their last bits, and the root mean square is never below the mean.
    return scored.withColumn("rmse", F.greatest("rmse", "mae")).withColumn("baseline_mae", baseline).drop("mean", "later")


def accuracy_by_length(accuracy: DataFrame) -> DataFrame:
    """Mean errors and the covered share of held-out months, per number of fitted months."""
    return accuracy.groupBy("fit_months").agg(
        F.count(F.lit(1)).alias("series"),
        F.avg("mae").alias("mae"),
        F.avg("baseline_mae").alias("baseline_mae"),
        (F.avg("covered") / HELD_OUT_MONTHS).alias("coverage"),
    )
