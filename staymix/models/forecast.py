"""Forecast each hotel's weekly check-ins from its own history.

Each week is predicted from the same week of all prior years, smoothed with its adjacent weeks and scaled by the latest
quarter's growth over the same quarter of those years. Years are weighted by their bookings in that season, with the
weight halving for each year of age. Smoothing and growth damping are tuned by grid search, backtesting on the last
weeks of history. Hotels without a prior season fall back to their recent median.
"""

from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from staymix.functions import exprs
from staymix.operators.bookings import current_stays
from staymix.operators.tallies import TALLY_INPUT_FIELDS
from staymix.outcome import Outcome, report_result
from staymix.sources.bookings import read_bookings
from staymix.sources.locations import require_no_overlap
from staymix.sources.parquet import write_table
from staymix.sources.scratch import materialize, create_scratch_folder
from staymix.sources.tables import table_path

DEFAULT_START = date(2017, 7, 3)

_WEEKS_PER_YEAR = 52
_WEEKS_PER_QUARTER = 13
_YEARLY_DECAY = 0.5

# Hyperparameter grid. Smoothing (the ``blur`` column) is the weight given to the two weeks adjacent to last year's
# week. Damping is the pseudo-count of bookings added to both quarters before computing the growth ratio.
_SMOOTHING_GRID = (0.0, 0.3, 0.6)
_DAMPING_GRID = (10, 40, 160)
_MAX_GROWTH = 1.5

_FORECAST_EXPR = f"""IF(
    earlier_cnt < 0.5,
    recent_median,
    ((1 - blur) * year_ago + blur * around_year_ago)
        * least((recent_cnt + damping) / (recent_year_ago_cnt + damping), {_MAX_GROWTH}D))"""


def weekly_forecast(bookings: DataFrame, start: date = DEFAULT_START) -> DataFrame:
    """Return forecast and actual check-ins for the 13 weeks from ``start``, for each hotel with earlier check-ins.

    ``yearly_mean`` is a naive baseline: the hotel's weekly mean over the last 52 weeks of history.
    """
    series = materialize(_build_weekly_series(bookings, start), "weekly-series")
    smoothing, damping = _tune_hyperparameters(series)
    features = _build_forecast_features(series, 0).selectExpr(
        "*", f"{smoothing}D AS blur", f"{damping} AS damping"
    )
    week_start = f"date_add(DATE '{start.isoformat()}', 7 * step) AS week_start"
    return features.selectExpr(
        "hotel_id",
        week_start,
        f"{_FORECAST_EXPR} AS forecast_cnt",
        "actual_cnt",
        "yearly_mean",
    )


def forecast_demand(
    spark: SparkSession, bookings: str, output: str, start: date = DEFAULT_START
) -> Outcome:
    """Write a 13-week forecast, and report its total absolute error and that of the 52-week mean baseline."""
    require_no_overlap(spark, output, bookings)
    forecast = write_table(
        weekly_forecast(read_bookings(spark, bookings, TALLY_INPUT_FIELDS), start),
        output,
    )
    errors = forecast.selectExpr(
        "sum(abs(forecast_cnt - actual_cnt)) AS absolute_error",
        "sum(abs(yearly_mean - actual_cnt)) AS yearly_mean_error",
    )
    return report_result(forecast.drop("yearly_mean"), **errors.first().asDict())


def hotel_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotel's forecast for the 13 weeks from 3 July 2017."""
    return forecast_demand(
        spark,
        table_path(data_dir, "bookings"),
        create_scratch_folder(spark, "forecast"),
    ).rows


def _build_weekly_series(bookings: DataFrame, start: date) -> DataFrame:
    """Return one row per hotel with history, where ``by_week`` maps week offsets from ``start`` to check-in counts.

    The size of the map is bounded by the number of calendar weeks.
    """
    stays = current_stays(bookings, "hotel_id", "checkin_date").dropna()
    week_expr = f"floor(datediff(checkin_date, DATE '{start.isoformat()}') / 7) AS week"
    counts = (
        stays.selectExpr("hotel_id", week_expr)
        .filter(f"week < {_WEEKS_PER_QUARTER}")
        .groupBy("hotel_id", "week")
        .count()
    )
    hotels = counts.groupBy("hotel_id").agg(
        *exprs(
            "min(week) < 0 AS has_history",
            "map_from_entries(collect_list(struct(week, count))) AS by_week",
        )
    )
    return hotels.filter("has_history").drop("has_history")


def _build_forecast_features(series: DataFrame, origin: int) -> DataFrame:
    """Build one feature row per hotel and weekly ``step`` of the quarter starting at week ``origin``.

    Only ``actual_cnt`` uses data from the origin onwards. ``typical`` is the weighted mean of prior years, from one
    quarter before the origin to one quarter after it.
    """

    def weekly_counts_expr(first_week: int | str, num_weeks: int) -> str:
        return f"transform(sequence(0L, {num_weeks - 1}L), step -> coalesce(by_week[{first_week} + step], 0))"

    def sum_expr(values: str, term: str = "item") -> str:
        return f"aggregate({values}, 0D, (so_far, item) -> so_far + {term})"

    first_week = origin - _WEEKS_PER_QUARTER
    num_weeks = 2 * _WEEKS_PER_QUARTER
    year_lags = f"transform(filter(map_keys(by_week), week -> week < {first_week}), week -> ceil(({first_week} - week) / {_WEEKS_PER_YEAR}))"
    season = f"struct(pow({_YEARLY_DECAY}, age - 1) AS decay, {weekly_counts_expr(f'{first_week} - {_WEEKS_PER_YEAR} * age', num_weeks + 1)} AS weeks)"
    weighted_season = f"struct(season.decay * {sum_expr(f'slice(season.weeks, 1, {num_weeks})')} AS weight, season.weeks AS weeks)"
    # Floor the divisor at 1 so that an isolated old booking decays instead of representing a whole season.
    weighted_mean = f"{sum_expr('seasons', 'item.weight * item.weeks[step]')} / greatest({sum_expr('seasons.weight')}, 1)"
    hotels = series.selectExpr(
        "*",
        f"{weekly_counts_expr(first_week, _WEEKS_PER_QUARTER)} AS recent",
        f"transform(transform(sort_array(array_distinct({year_lags})), age -> {season}), season -> {weighted_season}) AS seasons",
    ).selectExpr(
        "*", f"transform(sequence(0, {num_weeks}), step -> {weighted_mean}) AS typical"
    )
    hotels = hotels.selectExpr(
        "*",
        f"{sum_expr('recent')} AS recent_cnt",
        f"{sum_expr(f'slice(typical, 1, {_WEEKS_PER_QUARTER})')} AS recent_year_ago_cnt",
        f"{sum_expr(f'slice(typical, 1, {num_weeks})')} AS earlier_cnt",
        f"{sum_expr(weekly_counts_expr(origin - _WEEKS_PER_YEAR, _WEEKS_PER_YEAR))} / {_WEEKS_PER_YEAR} AS yearly_mean",
        f"sort_array(recent)[{_WEEKS_PER_QUARTER // 2}] AS recent_median",
    )
    return hotels.selectExpr(
        "*", f"explode(sequence(0, {_WEEKS_PER_QUARTER - 1})) AS step"
    ).selectExpr(
        "*",
        f"typical[{_WEEKS_PER_QUARTER} + step] AS year_ago",
        f"(typical[{_WEEKS_PER_QUARTER - 1} + step] + typical[{_WEEKS_PER_QUARTER + 1} + step]) / 2 AS around_year_ago",
        f"coalesce(by_week[{origin} + step], 0) AS actual_cnt",
    )


def _tune_hyperparameters(series: DataFrame) -> tuple[float, int]:
    """Return the smoothing and damping with the lowest last-quarter backtest error, breaking ties by grid order."""
    param_grid = list(product(_SMOOTHING_GRID, _DAMPING_GRID))
    structs = ", ".join(
        f"struct({smoothing}D AS blur, {damping} AS damping)"
        for smoothing, damping in param_grid
    )
    trials = _build_forecast_features(series, -_WEEKS_PER_QUARTER).selectExpr(
        "*", f"inline(array({structs}))"
    )
    totals = trials.groupBy("blur", "damping").agg(
        *exprs(f"sum(bigint(1000 * abs({_FORECAST_EXPR} - actual_cnt)))")
    )
    errors = {
        (smoothing, damping): error for smoothing, damping, error in totals.collect()
    }
    return min(param_grid, key=lambda params: errors.get(params, 0))
