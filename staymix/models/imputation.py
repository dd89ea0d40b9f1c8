"""Impute temperatures missing from a hotel's feed, so that bookings on those days aren't dropped.

Each estimate starts as a linear interpolation between the hotel's previous and next readings. A linear regression
corrects it using the hotel's centred two-week rolling mean and same-day readings from other hotels in its city. A
day's features exclude the hotel's own reading for that day, so every known reading is a training example. A tenth of
the readings is held out from both features and training to measure the error.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from staymix.functions import PRECEDING_ROWS_FRAME, exprs
from staymix.functions.weather import MAX_VALID_TEMP_C, MIN_VALID_TEMP_C
from staymix.operators.bookings import daily_checkins
from staymix.operators.skew import find_hot_keys, salted_join
from staymix.operators.weather import get_current_readings
from staymix.outcome import Outcome, report_result
from staymix.schemas import BOTH_YEARS, CHECKIN_KEY, HOTEL_DAY_KEY
from staymix.sources.bookings import read_bookings
from staymix.sources.locations import require_no_overlap
from staymix.sources.logs import read_log
from staymix.sources.parquet import write_table
from staymix.sources.scratch import materialize, create_scratch_folder
from staymix.sources.tables import read_hotels, table_paths

# Differences are clipped to this many degrees, since larger ones mostly come from faulty readings.
_MAX_DIFFERENCE_C = 10
_HOLDOUT_CONDITION = (
    "avg_tmpr_c IS NOT NULL AND (pmod(hotel_id, 10) + dayofmonth(day)) % 10 = 0"
)
_CITY_DAY_KEYS = ["city", "day"]


def estimate_temperatures(
    bookings: DataFrame,
    weather_log: DataFrame,
    hotels: DataFrame,
    years: Sequence[int] = BOTH_YEARS,
) -> DataFrame:
    """Compute ``estimate_c`` for held-out days and check-in days without a reading, at hotels with a known reading.

    ``measured_c`` and ``previous_c`` (the last known reading) are included for measuring the holdout error.
    """
    hotel_days = materialize(
        _with_hotel_history(_build_hotel_days(bookings, weather_log, hotels, years)),
        "hotel-days",
    )
    features = materialize(_with_features(hotel_days), "temperature-features")
    correction = _fit_correction(
        features.filter("known_c IS NOT NULL AND line_c IS NOT NULL")
    )
    return features.filter("known_c IS NULL AND line_c IS NOT NULL").selectExpr(
        "hotel_id",
        "day AS wthr_date",
        "held_out_c IS NOT NULL AS held_out",
        f"least(greatest(line_c + {correction}, {MIN_VALID_TEMP_C}), {MAX_VALID_TEMP_C}) AS estimate_c",
        "held_out_c AS measured_c",
        "previous_c",
    )


def impute_temperatures(
    spark: SparkSession,
    bookings: str,
    weather: str,
    hotels: str,
    output: str,
    years: Sequence[int] = BOTH_YEARS,
) -> Outcome:
    """Write estimates for check-in days without a reading to a table separate from measured weather.

    Reports the mean absolute error on the held-out readings, and that of a forward-fill baseline.
    """
    require_no_overlap(spark, output, bookings, weather, hotels)
    inputs = (
        read_bookings(spark, bookings, CHECKIN_KEY),
        read_log(spark, weather),
        read_hotels(spark, hotels),
    )
    estimates = estimate_temperatures(*inputs, years)
    write_table(
        estimates.filter("NOT held_out").select("hotel_id", "wthr_date", "estimate_c"),
        output,
    )
    errors = estimates.filter("held_out AND previous_c IS NOT NULL").selectExpr(
        "count(*) AS held_out_days",
        "avg(abs(estimate_c - measured_c)) AS mean_error_c",
        "avg(abs(previous_c - measured_c)) AS last_reading_error_c",
    )
    return report_result(
        estimates.drop("measured_c", "previous_c"), **errors.first().asDict()
    )


def temperature_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimates for the held-out readings and for 2016 and 2017 check-in days without a reading."""
    input_paths = table_paths(data_dir, "bookings", "weather_log", "hotels")
    return impute_temperatures(
        spark, *input_paths, create_scratch_folder(spark, "imputation")
    ).rows


def _clip_difference(difference: str) -> str:
    return f"IF(abs({difference}) > {_MAX_DIFFERENCE_C}, sign({difference}) * {_MAX_DIFFERENCE_C}, {difference})"


def _build_hotel_days(
    bookings: DataFrame, weather_log: DataFrame, hotels: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Return each hotel day with a reading or a check-in, splitting readings into ``known_c`` and ``held_out_c``."""
    hotel_days = get_current_readings(weather_log).join(
        daily_checkins(bookings, years), HOTEL_DAY_KEY, "full"
    )
    city_key = "xxhash64(lower(trim(country)), lower(trim(city))) AS city"
    hotel_cities = hotels.filter("trim(city) != ''").selectExpr("hotel_id", city_key)
    return hotel_days.join(hotel_cities, "hotel_id", "left").selectExpr(
        *HOTEL_DAY_KEY,
        "coalesce(city, xxhash64(hotel_id)) AS city",
        f"IF({_HOLDOUT_CONDITION}, NULL, avg_tmpr_c) AS known_c",
        f"IF({_HOLDOUT_CONDITION}, avg_tmpr_c, NULL) AS held_out_c",
    )


def _with_hotel_history(hotel_days: DataFrame) -> DataFrame:
    """Add the previous reading (``previous_c``), linear interpolation (``line_c``) and rolling mean (``fortnight_c``).

    All three use only the hotel's known readings from other days.
    """
    known_reading = "IF(known_c IS NULL, NULL, struct(day, known_c))"
    rolling_window = "OVER (PARTITION BY hotel_id ORDER BY day RANGE BETWEEN 7 PRECEDING AND 7 FOLLOWING)"
    windowed = hotel_days.selectExpr(
        "*",
        f"max({known_reading}) OVER (PARTITION BY hotel_id ORDER BY day {PRECEDING_ROWS_FRAME}) AS earlier",
        f"try_divide(sum(known_c) {rolling_window} - coalesce(known_c, 0), count(known_c) {rolling_window} - nvl2(known_c, 1, 0))"
        " AS fortnight_c",
        f"min({known_reading}) OVER (PARTITION BY hotel_id ORDER BY day DESC {PRECEDING_ROWS_FRAME}) AS later",
    )
    fraction = "datediff(day, earlier.day) / datediff(later.day, earlier.day)"
    interpolation = f"coalesce(earlier.known_c + (later.known_c - earlier.known_c) * {fraction}, earlier.known_c, later.known_c)"
    return windowed.selectExpr(
        *hotel_days.columns,
        "earlier.known_c AS previous_c",
        f"{interpolation} AS line_c",
        "fortnight_c",
    )


def _with_features(hotel_days: DataFrame) -> DataFrame:
    """Add ``features``: the rolling mean and city estimate relative to ``line_c``, and the peers' mean residual.

    Peers are the other hotels in the city. The residual (``surprise_c``) is a reading minus its interpolated value.
    The city estimate (``level_c``) is the peers' mean that day plus the hotel's mean offset from them. ``trust`` shifts
    weight from the rolling mean to the city features as more peers report. Peer statistics subtract the hotel's own
    contribution from the totals per city and day, which avoids a pairwise self-join.
    """
    hotel_days = hotel_days.selectExpr(
        "*", f"coalesce({_clip_difference('known_c - line_c')}, 0) AS surprise_c"
    )
    city_totals = hotel_days.groupBy(*_CITY_DAY_KEYS).agg(
        *exprs(
            "count(known_c) AS city_cnt",
            "sum(known_c) AS city_c",
            "sum(surprise_c) AS city_surprise_c",
        )
    )
    joined = salted_join(
        hotel_days,
        city_totals,
        _CITY_DAY_KEYS,
        find_hot_keys(hotel_days, _CITY_DAY_KEYS),
    )
    peer_stats = joined.selectExpr(
        "*", "city_cnt - nvl2(known_c, 1, 0) AS peer_cnt"
    ).selectExpr(
        "*",
        "try_divide(city_c - coalesce(known_c, 0), peer_cnt) AS peers_c",
        "try_divide(city_surprise_c - surprise_c, peer_cnt) AS peer_surprise_c",
        "peer_cnt / (peer_cnt + 0.5D) AS trust",
    )
    mean_offset = (
        f"avg({_clip_difference('known_c - peers_c')}) OVER (PARTITION BY hotel_id)"
    )
    city_estimates = peer_stats.selectExpr(
        "*", f"peers_c + coalesce({mean_offset}, 0) AS level_c"
    )
    feature_exprs = [
        f"(1 - trust) * {_clip_difference('fortnight_c - line_c')}",
        f"trust * {_clip_difference('level_c - line_c')}",
        "trust * peer_surprise_c",
    ]
    features = f"array({', '.join(f'coalesce({expr}, 0D)' for expr in feature_exprs)}) AS features"
    return city_estimates.selectExpr(
        *HOTEL_DAY_KEY, "known_c", "held_out_c", "previous_c", "line_c", features
    )


def _fit_correction(examples: DataFrame) -> str:
    """Fit a linear correction to ``line_c`` and return it as a SQL expression over ``features``."""
    labelled = examples.selectExpr(
        "features", f"{_clip_difference('known_c - line_c')} AS label"
    )
    if not labelled.selectExpr("max(label) > min(label)").first()[0]:
        return "0"
    regression = LinearRegression(solver="normal", fitIntercept=False, regParam=1e-3)
    model = regression.fit(labelled.withColumn("features", array_to_vector("features")))
    return " + ".join(
        f"{float(weight)!r}D * features[{index}]"
        for index, weight in enumerate(model.coefficients)
    )
