"""Registry of the jobs and queries that can be run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staymix import models, plans, streaming
from staymix.models.forecast import forecast_demand
from staymix.models.imputation import impute_temperatures
from staymix.models.stay_classifier import classify_stays
from staymix.plans.bookings.preparation import prepare_bookings
from staymix.plans.bookings.upsert import merge_deliveries
from staymix.plans.bookings.validation import validate_bookings
from staymix.plans.profiles.repair import publish_profile, repair_profile
from staymix.plans.profiles.table import merge_year
from staymix.plans.profiles.update import update_profile
from staymix.plans.profiles.yearly import (
    backfill_profiles,
    build_profile,
    build_profile_as_of,
)
from staymix.plans.stays.checkin_weather import enrich_checkins
from staymix.plans.summaries.guests import sketch_guests
from staymix.plans.weather.compaction import compact_log
from staymix.plans.weather.history import build_weather_history
from staymix.plans.weather.revisions import merge_revisions, store_weather
from staymix.plans.weather.table import build_weather_table
from staymix.plans.weather.validation import validate_log
from staymix.sources.keyed_table import read_keyed_table
from staymix.streaming.amendments import start_amended_profile
from staymix.streaming.chain import start_profile_chain
from staymix.streaming.deduplication import start_deduplication
from staymix.streaming.delivery_profiles import start_change_feed, start_legacy_profile
from staymix.streaming.delivery_quality import start_delivery_quality
from staymix.streaming.enrichment import start_enrichment
from staymix.streaming.expiry import start_expiring_profile
from staymix.streaming.feed_silence import start_silence_alerts
from staymix.streaming.idle_timeout import start_idle_timeout
from staymix.streaming.leader_alerts import start_leader_alerts
from staymix.streaming.live_weather import start_live_weather_profile
from staymix.streaming.profile_update import start_profile_update
from staymix.streaming.weather_table import start_weather_table
from staymix.streaming.weekly import start_weekly_counts

QueryFunction = Callable[[SparkSession, str], DataFrame]

# Jobs that take their input and output paths as arguments.
JOBS = (
    compact_log,
    build_profile,
    update_profile,
    start_profile_update,
    start_profile_chain,
    prepare_bookings,
    validate_bookings,
    merge_deliveries,
    enrich_checkins,
    build_weather_table,
    build_weather_history,
    validate_log,
    store_weather,
    merge_revisions,
    backfill_profiles,
    build_profile_as_of,
    merge_year,
    publish_profile,
    repair_profile,
    sketch_guests,
    classify_stays,
    forecast_demand,
    impute_temperatures,
    start_change_feed,
    start_legacy_profile,
    start_expiring_profile,
    start_idle_timeout,
    start_amended_profile,
    start_live_weather_profile,
    start_leader_alerts,
    start_enrichment,
    start_deduplication,
    start_weekly_counts,
    start_delivery_quality,
    start_weather_table,
    start_silence_alerts,
    read_keyed_table,
)


def queries() -> dict[str, QueryFunction]:
    """Discover all public functions whose parameters are exactly ``(spark, data_dir)``, keyed by name."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming, models)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
