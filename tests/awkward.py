"""A small synthetic dataset of edge cases, including malformed keys, dates and payloads.

It contains many ties, duplicates, nulls and boundary values. It is also skewed: one (hotel, day) key accounts for
over a third of the bookings and weather records.
"""

import math
import random
from datetime import date, timedelta

from staymix.functions.stays import STAY_TYPES
from tests.builders import (
    make_baseline_row,
    make_booking,
    instant,
    payload,
    make_weather_record,
)

HOT_HOTEL, HOT_DAY = 7, "2017-01-02"
_HOTEL_IDS = [HOT_HOTEL, 0, -3, 11, 12, 13, 14, 15, 16, 17, 2**63 - 1, 404]
_CLUSTERED_HOTEL_IDS = range(1000, 1150)
_AROUND_NEW_YEAR = [str(date(2016, 12, 26) + timedelta(n)) for n in range(14)]
_DAYS = [*_AROUND_NEW_YEAR, "2015-12-31", "2016-02-29", "2016-09-30", "2017-12-31"]
_NIGHTS = [-47, 0, 0, 1, 1, 1, 2, 7, 7, 8, 14, 14, 15, 30, 30, 31]
_TEMPERATURES_C = [
    -90,
    -90.1,
    -21,
    -5,
    -0.0,
    0,
    0.0,
    0.1,
    5,
    5.0,
    7.5,
    12,
    17.5,
    20,
    24.5,
    29,
    41,
    60,
    60.1,
    999.9,
]
_DELIVERIES = {
    -2: "2016-10-01T23:59:58",
    1: "2017-01-02",
    2: "2017-01-03",
    5: "2017-01-05",
    6: "2017-01-09",
}
_ARRIVAL_MICROS = [0, 2_000_000, 4_000_001, 4_000_700, 6_000_701]
_TIMESTAMP_OFFSETS = [
    timedelta(0),
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(days=-2),
    timedelta(days=3),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "bookings": _generate_bookings(rng) + _make_cutoff_bookings(),
        "weather_log": _generate_weather_log(rng, 420)
        + _generate_clustered_hotel_records(rng)
        + _make_fixed_warm_records(),
        "weather_revisions": _generate_weather_log(rng, 150),
        "profile_baseline": _generate_baseline_rows(rng),
        "hotels": _generate_hotels(rng),
        "hotel_notices": _generate_notices(rng),
    }


def _random_hotel_day(rng: random.Random) -> tuple[int, str]:
    return (
        (HOT_HOTEL, HOT_DAY)
        if rng.random() < 0.5
        else (rng.choice(_HOTEL_IDS), rng.choice(_DAYS))
    )


def _maybe_edge_case(
    rng: random.Random, default: object, edge_cases: list, probability: float = 0.15
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _date_format_variants(day: str) -> list[str]:
    return [
        day.replace("-0", "-"),
        f" {day}",
        f"{day}\n",
        f"{day}T14:00/x",
        day[:7],
        day[:4],
    ]


def _random_date_string(rng: random.Random, day: str) -> str | None:
    return _maybe_edge_case(
        rng,
        day,
        [
            *_date_format_variants(day),
            None,
            "",
            "junk",
            f"+{day}",
            f"0{day}",
            "2017-02-29",
            f"{day}x",
        ],
    )


def _generate_bookings(rng: random.Random) -> list[dict]:
    rows = []
    for delivery_no, delivered_at in _DELIVERIES.items():
        for booking_id in rng.sample([-(2**63), 2**63 - 1, *range(-20, 500)], 220):
            hotel_id, day = _random_hotel_day(rng)
            hotel_id = _maybe_edge_case(
                rng, hotel_id, [None, *rng.sample(_CLUSTERED_HOTEL_IDS, 3)], 0.1
            )
            row = make_booking(
                hotel_id,
                day,
                rng.choice(_NIGHTS),
                rng.choice([0, 0, 0, None, -1, 1, 2**31 - 1]),
            )
            booked_at = instant(delivered_at) - timedelta(
                days=rng.randrange(-2, 30), microseconds=rng.randrange(2)
            )
            row |= {
                "id": booking_id,
                "srch_ci": _random_date_string(rng, row["srch_ci"]),
                "srch_co": _random_date_string(rng, row["srch_co"]),
                "srch_adults_cnt": _maybe_edge_case(rng, 2, [None, -1, 0, 2**31 - 1]),
                "srch_rm_cnt": _maybe_edge_case(rng, 1, [None, -1, 0, 2**31 - 1]),
                "user_id": rng.choice([None, 1, 1, 1, 2, 3, -4]),
                "date_time": _maybe_edge_case(
                    rng, booked_at, [None, instant("1969-12-31T23:59:59.5")], 0.05
                ),
                "delivery_no": delivery_no,
                "arrived_at": instant(delivered_at)
                + timedelta(microseconds=rng.choice(_ARRIVAL_MICROS)),
            }
            rows += [row] * _maybe_edge_case(rng, 1, [2, 3, 6], 0.1)
    rng.shuffle(rows)
    return rows


def _generate_weather_log(rng: random.Random, num_records: int) -> list[dict]:
    rows = []
    for position in rng.sample(range(2 * num_records), num_records):
        hotel_id, day = _random_hotel_day(rng)
        row = make_weather_record(
            hotel_id,
            day,
            rng.choice(_TEMPERATURES_C),
            log_partition=position % 3,
            log_offset=position // 3 * 1000 - 70_000,
        )
        edge_case_keys = [
            None,
            "",
            "heartbeat",
            f"0{row['key']}",
            f"+{row['key']}",
            f"{2**64}/{day}",
            f"{hotel_id}/2017-02-29",
        ]
        text = row["value"]
        edge_case_values = [
            *(
                None,
                "",
                "null",
                "5",
                "{}",
                f"[{text}]",
                f"{text} x",
                text + text,
                text[:-1],
                f" {text}\n",
            ),
            *(
                payload(hotel_id, day, temperature_c)
                for temperature_c in (
                    None,
                    "5.5",
                    "NaN",
                    True,
                    [5],
                    {"avg_tmpr_c": 5},
                    1e22,
                )
            ),
            *(
                payload(other_id, day, 5)
                for other_id in (hotel_id - 1, str(hotel_id), 1.5, 10**20)
            ),
            text.replace('"', "'"),
            text.replace("avg_tmpr_c", "AVG_TMPR_C"),
            text.replace(f'"{day[:4]}"', day[:4]),
            text.replace("{", '{"station":{"avg_tmpr_c":33},'),
        ]
        row["key"] = _maybe_edge_case(
            rng,
            row["key"],
            edge_case_keys
            + [f"{hotel_id}/{variant}" for variant in _date_format_variants(day)],
        )
        row["value"] = _maybe_edge_case(rng, text, edge_case_values, 0.25)
        row["timestamp"] = _maybe_edge_case(
            rng, row["timestamp"] + rng.choice(_TIMESTAMP_OFFSETS), [None], 0.1
        )
        rows.append(row)
    return rows


def _make_cutoff_bookings() -> list[dict]:
    """Build bookings that arrive exactly at, and just after, the as-of cutoff of a historical profile."""
    arrivals = {900: instant("2016-10-02"), 901: instant("2016-10-02T00:00:00.000001")}
    return [
        make_booking(11, "2016-09-01", 1, id=n, delivery_no=-2, arrived_at=arrival)
        for n, arrival in arrivals.items()
    ]


def _make_fixed_warm_records() -> list[dict]:
    """Build weather records that keep the hot key and the cutoff bookings' check-in day warm for any seed."""
    return [
        make_weather_record(
            HOT_HOTEL,
            HOT_DAY,
            3,
            timestamp=instant("2017-01-09"),
            log_partition=9,
            log_offset=0,
        ),
        make_weather_record(
            11,
            "2016-09-01",
            3,
            timestamp=instant("2016-10-02"),
            log_partition=9,
            log_offset=1,
        ),
    ]


def _generate_clustered_hotel_records(rng: random.Random) -> list[dict]:
    sampled_ids = rng.sample(_CLUSTERED_HOTEL_IDS, 100)
    return [
        make_weather_record(
            hotel_id, HOT_DAY, hotel_id % 9, log_partition=9, log_offset=hotel_id
        )
        for hotel_id in sampled_ids
    ]


def _generate_baseline_rows(rng: random.Random) -> list[dict]:
    labels = [*(stay_type.label for stay_type in STAY_TYPES), "short stay", None]
    return [
        make_baseline_row(
            hotel_id,
            with_children,
            (
                _maybe_edge_case(rng, rng.randrange(4), [None, -1, 40], 0.1)
                for _ in range(5)
            ),
            most_popular,
        )
        for hotel_id in [*_HOTEL_IDS[:-2], 555]
        for with_children, most_popular in zip((False, True), rng.sample(labels, 2))
    ]


def _generate_hotels(rng: random.Random) -> list[dict]:
    antimeridian_coords = [(10, 179.995), (10, -179.995), (10, -179.995), (10.05, 180)]
    polar_coords = [(89.995, 0), (89.995, 170), (89.95, 90)]
    invalid_coords = [(None, 5), (91, 5), (5, math.nan), (5, -180.1)]
    coords_by_hotel = dict(
        zip(_HOTEL_IDS, antimeridian_coords + polar_coords + invalid_coords)
    )
    for hotel_id in _CLUSTERED_HOTEL_IDS:
        spread = rng.choice([0.001, 0.001, 0.001, 0.15])
        coords_by_hotel[hotel_id] = (
            48.005 + rng.random() * spread,
            2.005 + rng.random() * spread,
        )
    return [
        {
            "hotel_id": hotel_id,
            "country": rng.choice(["Åland", "Åland", "ÅLAND ", "Unknown", "", None]),
            "city": rng.choice(["Çor", " ÇOR", "Wen", "  ", None]),
            "latitude": latitude,
            "longitude": longitude,
            "room_cnt": rng.choice([None, -1, 0, 3, 40]),
        }
        for hotel_id, (latitude, longitude) in coords_by_hotel.items()
    ]


def _generate_notices(rng: random.Random) -> list[dict]:
    timestamps = [
        *(
            None,
            "unknown",
            "2016",
            "10:00:00",
            "2016-02-30",
            "2016-10-07",
            " 2016-10-07 ",
            "2016-10-06 23:59:59.5",
        ),
        *(
            "2016-10-07T08:00:00+09:00",
            "2016-10-06T20:00:00-05:00",
            "2016-10-07T00:30Z",
            "2016-10-07T02:10:00+0200",
        ),
    ]
    keys = [None, -1, *range(30)]
    return [
        {
            "key": rng.choice(keys),
            "value": rng.choice([None, "open", "closed"]),
            "timestamp": rng.choice(timestamps),
        }
        for _ in range(80)
    ]
