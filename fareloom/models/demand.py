"""Forecast weekly bookings per route.

Most routes are too sparse to model as individual time series, so the forecast is top-down: a damped-trend
forecast of network-wide bookings times the route's share. Shares are exponentially weighted with several
half-lives, and a single regression over all routes fits their blend weights by backtesting on earlier weeks.
"""

from datetime import date, timedelta
from itertools import groupby, product

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    count,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    lit,
    struct,
)

from fareloom.functions.arrays import elements_at, positions_of
from fareloom.operators.visits import deduplicate_visits
from fareloom.schemas import TICKET
from fareloom.sources.datasets import scan_table
from fareloom.workspace import checkpoint

# Half-life in days of each exponentially weighted route share.
SHARE_HALF_LIVES = {"short_share": 10, "medium_share": 40, "long_share": 160}
REPLAYED_WEEKS = 8
# Weekly damping factor for the network trend.
TREND_DAMPING = 0.9


def forecast_routes(
    visits: DataFrame, learn_through: date, weeks: int = 4
) -> DataFrame:
    """Return weekly `forecast` and `actual` bookings after `learn_through` for each route seen by that date."""
    bookings = checkpoint(_count_daily_bookings(visits, learn_through))
    history = bookings.filter("age >= 0")
    # Safe to collect: one row per calendar day.
    daily_totals = dict(history.groupBy("age").sum("bookings").collect())
    blend_weights = _fit_blend_weights(history, daily_totals, 7 * weeks)
    share = sum(weight * col(name) for name, weight in blend_weights.items())

    forecast_weeks = [
        struct(
            lit(learn_through + timedelta(days=7 * week + 1)).alias("week_start"),
            _sum_bookings_between(-7 * week - 7, -7 * week - 1).alias("actual"),
            lit(level).alias("level"),
        )
        for week, level in enumerate(_forecast_network_bookings(daily_totals, weeks))
    ]
    routes = bookings.groupBy("route").agg(
        F.max("age").alias("oldest"),
        array(*forecast_weeks).alias("weeks"),
        *_route_share_aggregates(daily_totals, as_of_age=0),
    )
    forecast = greatest(share, lit(0.0)) * col("level")
    route_weeks = routes.filter("oldest >= 0").select("*", inline("weeks"))
    return route_weeks.select(
        "route", "week_start", "actual", forecast.alias("forecast")
    )


def route_demand_forecast(
    spark: SparkSession, data_dir: str, learn_through: date = date(2024, 9, 6)
) -> DataFrame:
    """Forecast bookings per route for the next four weeks (Saturday to Friday with the default cutoff)."""
    return forecast_routes(scan_table(spark, data_dir, "visits"), learn_through)


def _count_daily_bookings(visits: DataFrame, learn_through: date) -> DataFrame:
    """Count visits with a booking per route and `age` (days before `learn_through`, negative for later dates)."""
    routes = array_distinct(
        elements_at("products_id", positions_of("products_category1", TICKET), "")
    )
    age = datediff(lit(learn_through), "visit_date")
    ticket_visits = visits.filter(array_contains("products_category1", TICKET))
    bookings = deduplicate_visits(
        ticket_visits, routes.alias("routes"), age.alias("age")
    ).withColumn("route", explode("routes"))
    return (
        bookings.filter("route != ''")
        .groupBy("route", "age")
        .agg(count("*").alias("bookings"))
    )


def _sum_bookings_between(min_age: int, max_age: int) -> Column:
    return expr(f"sum(if(age BETWEEN {min_age} AND {max_age}, bookings, 0))")


def _route_share_aggregates(
    daily_totals: dict[int, int], as_of_age: int
) -> list[Column]:
    """Build one aggregate per half-life for a route's exponentially weighted booking share at `as_of_age`."""
    shares = []
    for name, half_life in SHARE_HALF_LIVES.items():
        network_total = sum(
            n * 0.5 ** ((age - as_of_age) / half_life)
            for age, n in daily_totals.items()
            if age >= as_of_age
        )
        route_total = expr(
            f"sum(if(age >= {as_of_age}, bookings * pow(0.5, (age - {as_of_age}) / {half_life}), 0))"
        )
        shares.append((route_total / (network_total or 1)).alias(name))
    return shares


def _fit_blend_weights(
    history: DataFrame, daily_totals: dict[int, int], horizon_days: int
) -> dict[str, float]:
    """Fit the share blend weights on backtest windows, falling back to equal weights if there are none."""
    backtests = []
    for cutoff_age in range(horizon_days, horizon_days + 7 * REPLAYED_WEEKS, 7):
        horizon_total = sum(
            n
            for age, n in daily_totals.items()
            if cutoff_age - horizon_days <= age < cutoff_age
        )
        if horizon_total and max(daily_totals) >= cutoff_age:
            actual_share = (
                _sum_bookings_between(cutoff_age - horizon_days, cutoff_age - 1)
                / horizon_total
            )
            backtests.append(
                struct(
                    actual_share.alias("label"),
                    *_route_share_aggregates(daily_totals, cutoff_age),
                )
            )
    if not backtests:
        return dict.fromkeys(SHARE_HALF_LIVES, 1 / len(SHARE_HALF_LIVES))
    examples = checkpoint(
        history.groupBy("route")
        .agg(array(*backtests).alias("replays"))
        .select(inline("replays"))
    )
    assembled = VectorAssembler(
        inputCols=list(SHARE_HALF_LIVES), outputCol="features"
    ).transform(examples)
    weights = (
        LinearRegression(fitIntercept=False, solver="normal")
        .fit(assembled)
        .coefficients.toArray()
    )
    # Blended shares must still sum to 1, so spread the difference evenly across the weights.
    return dict(
        zip(SHARE_HALF_LIVES, (weights + (1 - weights.sum()) / len(weights)).tolist())
    )


def _forecast_network_bookings(daily_totals: dict[int, int], weeks: int) -> list[float]:
    """Forecast network-wide bookings with Holt's damped trend method on log weekly totals.

    The two smoothing parameters are grid-searched to minimize historical squared forecast error. Days with no
    bookings are treated as missing data, and their weekly totals are extrapolated from the remaining days.
    """
    by_week = groupby(sorted(daily_totals, reverse=True), key=lambda age: age // 7)
    log_totals = np.log(
        [7 * np.mean([daily_totals[age] for age in ages]) for _, ages in by_week]
    )
    if not len(log_totals):
        return [0.0] * weeks
    trend_multipliers = np.cumsum(TREND_DAMPING ** np.arange(1, weeks + 1))

    def evaluate_holt(alpha: float, beta: float) -> tuple[float, list[float]]:
        level = log_totals[0]
        trend = 0.0
        squared_error = 0.0
        for week in range(1, len(log_totals)):
            actuals = log_totals[week : week + weeks]
            residuals = actuals - (level + trend * trend_multipliers[: len(actuals)])
            squared_error += residuals @ residuals
            level += TREND_DAMPING * trend + alpha * residuals[0]
            trend = TREND_DAMPING * trend + beta * alpha * residuals[0]
        return squared_error, np.exp(level + trend * trend_multipliers).tolist()

    return min(
        evaluate_holt(*params) for params in product(np.linspace(0.1, 0.9, 9), repeat=2)
    )[1]
