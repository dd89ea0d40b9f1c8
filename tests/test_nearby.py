"""Tests for weather zones and nearest-donor lookup in dense hotel clusters and near the distance thresholds."""

import math
import random

from staymix.functions.geo import EARTH_RADIUS_KM
from staymix.operators import nearest
from staymix.plans.nearby.donors import nearest_hotel_weather
from staymix.plans.nearby.zones import weather_zones
from staymix.sources.scratch import materialize
from tests.builders import (
    make_booking,
    make_weather_record,
    collect_sorted_rows,
    write_tables,
)
from tests.comparison import assert_matches_reference_sql

DAY = "2017-05-05"


def make_hotels_near_equator(offsets_km: list[tuple[float, float]]) -> list[dict]:
    """Build hotel rows from (north, east) offsets in kilometres from latitude 0, longitude 0."""
    coordinates = (
        (math.degrees(km / EARTH_RADIUS_KM) for km in offset) for offset in offsets_km
    )
    return [
        {"hotel_id": n, "latitude": lat, "longitude": lon}
        for n, (lat, lon) in enumerate(coordinates)
    ]


def make_location_cluster(
    rng: random.Random, west_km: float, east_km: float, size: int
) -> list[tuple[float, float]]:
    """Generate ``size`` (north, east) offsets: one on each of the west and east bounds, the rest strictly between."""
    interior = [
        (rng.uniform(0.1, 0.3), rng.uniform(west_km + 0.01, east_km - 0.01))
        for _ in range(size - 2)
    ]
    return [*interior, (0.2, west_km), (0.2, east_km)]


def test_single_hotel_pair_connects_two_clusters(spark, tmp_path, small_hot_keys):
    rng = random.Random(0)
    locations = (
        make_location_cluster(rng, 0.1, 0.5, 150)
        + make_location_cluster(rng, 2.4999, 2.9, 150)
        + make_location_cluster(rng, 4.9001, 5.3, 150)
    )
    zones_df = weather_zones(
        spark, write_tables(tmp_path, hotels=make_hotels_near_equator(locations))
    )
    assert set(collect_sorted_rows(zones_df, "zone_id", "zone_size")) == {
        (0, 300),
        (300, 150),
    }


def test_nearest_donors_are_exact_in_and_near_dense_cluster(
    spark, tmp_path, small_hot_keys
):
    rng = random.Random(0)
    donors = make_location_cluster(rng, 0.1, 0.5, 200) + [(0.2, 0.5)] * 100
    recipients = make_location_cluster(rng, 0.1, 0.5, 40) + make_location_cluster(
        rng, 10.4, 10.6, 40
    )
    data_dir = write_tables(
        tmp_path,
        hotels=make_hotels_near_equator(donors + recipients),
        weather_log=[
            make_weather_record(hotel, DAY, hotel / 10) for hotel in range(len(donors))
        ],
        bookings=[
            make_booking(hotel, DAY, 1) for hotel in range(len(donors + recipients))
        ],
    )
    assert_matches_reference_sql(
        nearest_hotel_weather(spark, data_dir),
        nearest_hotel_weather,
        data_dir,
        len(recipients),
    )


def test_sparse_points_are_matched_without_entering_dense_cluster_search(
    spark, monkeypatch
):
    materialized_counts = []

    def spy_materialize(df, label):
        materialized_df = materialize(df, label)
        materialized_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(nearest, "materialize", spy_materialize)
    position_expr = "array(IF(id < 100, id / 100, id * 10D), 0.5D)"
    points_df = spark.range(5000).selectExpr(
        "id AS point", f"{position_expr} AS position"
    )
    queries_df = spark.range(50, 5000, 1000).selectExpr(
        "id AS query", f"{position_expr} AS origin"
    )
    candidates_df = nearest.NearestNeighbourSearch(
        ["query"], dimensions=2, reach=1.0
    ).candidates(queries_df, points_df)
    assert set(collect_sorted_rows(candidates_df, "query", "point")) >= {
        (point_id, point_id) for point_id in range(50, 5000, 1000)
    }
    assert sum(materialized_counts) < 500
