"""Extract temperature readings from the weather log.

Bookings match weather records on the string key ``<hotel_id>/<srch_ci>``. This module splits the key into those two
columns instead of building it for every booking. Both sides of a join are then grouped by the same columns, so the
join needs no extra shuffle. Logs are compacted before parsing or filtering, which avoids parsing superseded payloads
and prevents a stale warm reading from surviving a cold correction.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staymix.functions import evaluate_once, exprs, named_exprs
from staymix.functions.dates import ISO_DATE
from staymix.functions.weather import (
    HOTEL_ID,
    parse_json_with_sentinel,
    is_valid_temperature,
    is_warm,
    date_text_from_key,
    hotel_id_from_key,
    extract_single_object,
)
from staymix.operators.latest import latest_per_key
from staymix.operators.skew import spread
from staymix.schemas import (
    CHECKIN_KEY,
    HOTEL_DAY_KEY,
    PAYLOAD_FIELD_TYPES,
    RECORD_ORDER,
    to_ddl,
)


def decode(log: DataFrame) -> DataFrame:
    """Cast the log's ``key`` and ``value`` columns to strings."""
    return log.withColumns(named_exprs(key="string(key)", value="string(value)"))


def compact(log: DataFrame) -> DataFrame:
    """Return the latest decoded record per key. Tombstones and malformed payloads are treated as regular records."""
    return latest_per_key(decode(log), ["key"], RECORD_ORDER)


def parse_payloads(
    records: DataFrame, fields: Sequence[str] = tuple(PAYLOAD_FIELD_TYPES)
) -> DataFrame:
    """Parse the JSON ``value`` column with the payload schema and replace it with the requested fields.

    Missing or mistyped fields are null. If the value is not a single well-formed JSON object, all fields are null.
    """
    parsed = records.selectExpr(
        "*",
        f"{parse_json_with_sentinel('value', to_ddl(PAYLOAD_FIELD_TYPES))} AS _parsed",
    )
    field_exprs = {
        field: f"{extract_single_object('_parsed')}.{field}" for field in fields
    }
    return parsed.selectExpr("*", evaluate_once(**field_exprs)).drop("value", "_parsed")


def with_temperature(records: DataFrame) -> DataFrame:
    """Replace the JSON ``value`` column with its ``avg_tmpr_c`` field."""
    return parse_payloads(records, ["avg_tmpr_c"])


def with_verdict(records: DataFrame) -> DataFrame:
    """Replace ``value`` with a ``verdict`` struct holding a ``warm`` flag. Its maximum per key is the latest record."""
    verdict_expr = f"struct({', '.join(RECORD_ORDER)}, {is_warm()} AS warm) AS verdict"
    return with_temperature(records).selectExpr("* EXCEPT (avg_tmpr_c)", verdict_expr)


def get_checkin_records(
    log: DataFrame, years: Sequence[int] | None = None
) -> DataFrame:
    """Return records that could match a check-in in the given years, keyed by ``hotel_id`` and ``srch_ci``."""
    year_pattern = rf"\s*({'|'.join(f'{year:04d}' for year in years)})" if years else ""
    return _parse_keys(log, year_pattern, srch_ci=date_text_from_key("key"))


def temperatures(log: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """Return the latest ``avg_tmpr_c``, which may be null, for each ``hotel_id`` and ``srch_ci`` in the log."""
    latest_records = latest_per_key(
        get_checkin_records(log, years), CHECKIN_KEY, RECORD_ORDER
    )
    return with_temperature(latest_records).drop(*RECORD_ORDER)


def warm_days(
    log: DataFrame, years: Sequence[int] | None = None, compacted: bool = True
) -> DataFrame:
    """Return one row per warm ``hotel_id`` and ``srch_ci``, with the ``weight`` to apply to that day's bookings.

    With compaction the weight is 1. Otherwise it is the number of warm records for the day, including superseded
    ones, which gives the same counts as joining the raw log without the join fan-out.
    """
    if compacted:
        return (
            temperatures(log, years)
            .filter(is_warm())
            .selectExpr(*CHECKIN_KEY, "1L AS weight")
        )
    warm_records = with_temperature(get_checkin_records(log, years)).filter(is_warm())
    return warm_records.groupBy(*CHECKIN_KEY).agg(*exprs("count(*) AS weight"))


def get_daily_records(log: DataFrame) -> DataFrame:
    """Return records whose key contains a valid ``yyyy-MM-dd`` date, keyed by ``hotel_id`` and ``day``."""
    records = _parse_keys(
        log, rf"{ISO_DATE}\z", day=f"try_cast({date_text_from_key('key')} AS DATE)"
    )
    return records.filter("day IS NOT NULL")


def get_current_readings(log: DataFrame) -> DataFrame:
    """Return the latest ``avg_tmpr_c`` for each ``hotel_id`` and ``day``, if it is a valid temperature.

    Each hotel has at most one row per calendar day, which bounds the size of windows partitioned by hotel.
    """
    latest_records = latest_per_key(
        spread(get_daily_records(log), HOTEL_DAY_KEY), HOTEL_DAY_KEY, RECORD_ORDER
    )
    return (
        with_temperature(latest_records)
        .filter(is_valid_temperature())
        .drop(*RECORD_ORDER)
    )


def _parse_keys(log: DataFrame, date_pattern: str, **day: str) -> DataFrame:
    matching = decode(log).filter(f"key RLIKE r'^{HOTEL_ID}/{date_pattern}'")
    parsed = matching.selectExpr(
        evaluate_once(hotel_id=hotel_id_from_key("key"), **day), "value", *RECORD_ORDER
    )
    return parsed.filter("hotel_id IS NOT NULL")
