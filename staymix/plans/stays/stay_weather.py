"""Weather statistics over all nights of each stay."""

from pyspark.sql import DataFrame, SparkSession

from staymix.functions import exprs
from staymix.functions.stays import MAX_NIGHTS
from staymix.functions.weather import is_warm
from staymix.operators.bookings import classify, proper_stays
from staymix.operators.skew import find_hot_keys, salted_join, estimate_task_count
from staymix.operators.weather import get_current_readings
from staymix.sources.tables import read_tables

# A bucket holds a hotel's readings for two consecutive periods, so it covers any stay that starts in the first.
_BUCKET_DAYS = MAX_NIGHTS
_BUCKET_KEY = ["hotel_id", "page"]


def _date_bucket_expr(date_col: str) -> str:
    return f"floor(unix_date({date_col}) / {_BUCKET_DAYS})"


def summarize_stay_weather(bookings: DataFrame, log: DataFrame) -> DataFrame:
    """Return each current stay's nights with a reading, cold nights, and min, max and mean temperature.

    A stay is joined to one date bucket of at most 60 readings. It is never exploded into nights, which avoids a second
    shuffle to re-aggregate it. The task count scales with input size to keep the rows sorted per task roughly constant.
    """
    num_tasks = estimate_task_count(bookings, log)
    bucketed_readings = get_current_readings(log).selectExpr(
        "*",
        f"explode(array({_date_bucket_expr('day')} - 1, {_date_bucket_expr('day')})) AS page",
    )
    if num_tasks:
        bucketed_readings = bucketed_readings.repartition(num_tasks, *_BUCKET_KEY)
    buckets = bucketed_readings.groupBy(*_BUCKET_KEY).agg(
        *exprs("sort_array(collect_list(struct(day, avg_tmpr_c))) AS days")
    )
    bucket_expr = f"{_date_bucket_expr('checkin_date')} AS page"
    stays = proper_stays(bookings).selectExpr(
        "*", bucket_expr, "date_add(checkin_date, durationOfStay) AS checkout_date"
    )
    hot_keys = find_hot_keys(
        classify(bookings).selectExpr("hotel_id", bucket_expr), _BUCKET_KEY, num_tasks
    )
    joined = salted_join(stays, buckets, _BUCKET_KEY, hot_keys, tasks=num_tasks)
    stay_temperatures_expr = "filter(days, reading -> reading.day >= checkin_date AND reading.day < checkout_date).avg_tmpr_c"
    return joined.selectExpr(
        "*", f"coalesce({stay_temperatures_expr}, array()) AS degrees"
    ).selectExpr(
        "id",
        "hotel_id",
        "durationOfStay AS nights",
        "size(degrees) AS covered_nights",
        f"size(filter(degrees, night -> NOT {is_warm('night')})) AS cold_nights",
        "array_min(degrees) AS min_tmpr_c",
        "array_max(degrees) AS max_tmpr_c",
        "try_divide(aggregate(degrees, 0D, (so_far, night) -> so_far + night), size(degrees)) AS mean_tmpr_c",
    )


def whole_stay_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weather summary for every stay."""
    return summarize_stay_weather(
        *read_tables(spark, data_dir, "bookings", "weather_log")
    )
