"""Explicit input schemas and the column groups shared across jobs. Schemas are never inferred from files."""

from collections.abc import Iterable, Mapping

BOOKING_FIELD_TYPES = {
    "id": "BIGINT",
    "srch_ci": "STRING",
    "srch_co": "STRING",
    "srch_children_cnt": "INT",
    "hotel_id": "BIGINT",
    "srch_adults_cnt": "INT",
    "srch_rm_cnt": "INT",
    "user_id": "BIGINT",
    "date_time": "TIMESTAMP",
    "remark": "STRING",
    "delivery_no": "BIGINT",
    "arrived_at": "TIMESTAMP",
}

# The top-level fields of a weather record's JSON value. Names are case-sensitive.
PAYLOAD_FIELD_TYPES = {
    "Id": "BIGINT",
    "wthr_date": "STRING",
    "avg_tmpr_c": "DOUBLE",
    "year": "STRING",
    "month": "STRING",
    "day": "STRING",
}

# The booking fields that a profile needs: check-in, check-out, children and hotel.
STAY_FIELDS = ["srch_ci", "srch_co", "srch_children_cnt", "hotel_id"]

# The grouping key of a profile, which has one row per group.
GROUP = ["hotel_id", "withChildren"]

# Hotel ID and raw check-in date string: the two components of a weather key.
CHECKIN_KEY = ["hotel_id", "srch_ci"]

# Hotel ID and parsed calendar date, independent of the original date format.
HOTEL_DAY_KEY = ["hotel_id", "day"]

# Bookings are applied in this order. Rows that match on both columns are duplicates.
BOOKING_ORDER = ["delivery_no", "id"]

# Sort order of log records from oldest to newest, with null timestamps first.
RECORD_ORDER = ["timestamp", "log_offset", "log_partition"]

# Defaults for the year that initializes a profile and the year that updates it.
BASELINE_YEAR = 2016
UPDATE_YEAR = 2017
BOTH_YEARS = (BASELINE_YEAR, UPDATE_YEAR)


def to_ddl(
    field_types: Mapping[str, str], field_names: Iterable[str] | None = None
) -> str:
    """Build a DDL schema string for the given fields, or for all fields by default."""
    return ", ".join(
        f"{name} {field_types[name]}"
        for name in (field_types if field_names is None else field_names)
    )


BOOKINGS_SCHEMA = to_ddl(BOOKING_FIELD_TYPES)
LOG_SCHEMA = "key BINARY, value BINARY, timestamp TIMESTAMP, log_partition BIGINT, log_offset BIGINT"
NOTICES_SCHEMA = "key BIGINT, value STRING, timestamp STRING"
HOTELS_SCHEMA = "hotel_id BIGINT, hotel_name STRING, country STRING, city STRING, latitude DOUBLE, longitude DOUBLE, room_cnt INT"

GROUP_DDL = "hotel_id BIGINT, withChildren BOOLEAN"
PROFILE_METRICS_DDL = (
    "erroneous_data_cnt INT, short_stay_cnt INT, standard_stay_cnt INT, standard_extended_stay_cnt INT, "
    "long_stay_cnt INT, most_popular_stay_type STRING"
)
PROFILE_SCHEMA = f"{GROUP_DDL}, {PROFILE_METRICS_DDL}"
TIMESTAMPED_PROFILE_SCHEMA = (
    f"{GROUP_DDL}, batch_timestamp TIMESTAMP, {PROFILE_METRICS_DDL}"
)
