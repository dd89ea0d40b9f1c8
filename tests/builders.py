"""Builders for small test inputs."""

import itertools
import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from staymix.functions.stays import COUNT_COLUMNS, MOST_POPULAR_COLUMN
from staymix.sources.bookings import AVRO_FORMAT
from staymix.sources.tables import TABLE_SCHEMAS, table_path

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
_id_counter = itertools.count(1)


def instant(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_booking(
    hotel_id: int | None,
    checkin: str,
    nights: int,
    children: int | None = 0,
    **overrides,
) -> dict:
    """Build a booking with an auto-incrementing ``id``."""
    return {
        "id": next(_id_counter),
        "srch_ci": checkin,
        "srch_co": str(date.fromisoformat(checkin) + timedelta(nights)),
        "srch_children_cnt": children,
        "hotel_id": hotel_id,
        "delivery_no": 1,
        "arrived_at": instant("2016-01-01"),
        **overrides,
    }


def payload(hotel_id: int, day: str, temperature_c: object) -> str:
    year, month, day_of_month = day.split("-")
    fields = {
        "Id": hotel_id,
        "wthr_date": day,
        "avg_tmpr_c": temperature_c,
        "year": year,
        "month": month,
        "day": day_of_month,
    }
    return json.dumps(fields, separators=(",", ":"))


def make_weather_record(
    hotel_id: int, day: str, temperature_c: object, **overrides
) -> dict:
    """Build a weather record with an auto-incrementing log offset."""
    return {
        "key": f"{hotel_id}/{day}",
        "value": payload(hotel_id, day, temperature_c),
        "timestamp": instant(day) + timedelta(1),
        "log_partition": 0,
        "log_offset": next(_id_counter),
        **overrides,
    }


def make_baseline_row(
    hotel_id: int,
    with_children: bool,
    counts: Iterable[int | None],
    most_popular: str | None,
) -> dict:
    """Build a profile baseline row. Stay counts are ordered: erroneous, short, standard, extended, long."""
    return {
        "hotel_id": hotel_id,
        "with_children": with_children,
        **dict(zip(COUNT_COLUMNS, counts)),
        MOST_POPULAR_COLUMN: most_popular,
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    fields = (field.split() for field in TABLE_SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        rows, pa.schema((column, _ARROW_TYPES[sql_type]) for column, sql_type in fields)
    )


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows using the named table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def write_bookings_file(spark: SparkSession, folder: Path, rows: list[dict]) -> str:
    """Append one Avro file to a bookings directory."""
    make_df(spark, "bookings", rows).coalesce(1).write.format(AVRO_FORMAT).mode(
        "append"
    ).save(str(folder))
    return str(folder)


def write_log_file(folder: Path, rows: list[dict]) -> str:
    """Append one Parquet file to a weather log directory."""
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table("weather_log", rows), folder / f"{next(_id_counter)}.parquet"
    )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = (tuple(row.values()) for row in table.to_pylist())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
