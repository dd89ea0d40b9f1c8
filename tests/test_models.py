"""Tests for estimates and models, using brute-force reference implementations or accuracy on held-out data."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from staymix.functions.stays import STAY_TYPES
from staymix.models.anomalies import anomaly_scores, booking_anomaly_scores
from staymix.models.demand_factors import temperature_demand_factors
from staymix.models.forecast import (
    DEFAULT_START,
    forecast_demand,
    hotel_demand_forecast,
    weekly_forecast,
)
from staymix.models.imputation import impute_temperatures, temperature_imputation
from staymix.models.peers import approx_similar_hotels, similar_hotels
from staymix.models.segments import hotel_stay_mix_clusters, segment_hotels
from staymix.models.smoothing import profile_smoothing
from staymix.models.stay_classifier import classify_stays, stay_type_classifier
from staymix.plans.summaries.guests import (
    approx_distinct_guests,
    estimate_distinct_guests,
    sketch_guests,
)
from staymix.sources.tables import table_path, table_paths
from tests.builders import (
    make_booking,
    make_df,
    instant,
    make_weather_record,
    collect_sorted_rows,
    write_tables,
)
from tests.comparison import select

NIGHTS = [0, 1, 3, 10, 20]


def create_mix_df(spark, mixes: pd.DataFrame) -> DataFrame:
    return spark.createDataFrame(
        pa.table({"hotel_id": list(mixes.index), "mix": mixes.to_numpy().tolist()})
    )


def assert_approximate_nearest_neighbors(
    result_df: DataFrame, mixes: pd.DataFrame
) -> None:
    """Assert that each hotel's peer distances are correct and within 0.02 of the exact neighbour's at each rank."""
    actual = pd.DataFrame(
        collect_sorted_rows(result_df), columns=["hotel", "place", "peer", "distance"]
    )
    num_peers = min(5, len(mixes) - 1)
    assert len(actual) == len(mixes) * num_peers
    for hotel, rows in actual.groupby("hotel"):
        distances = (mixes.drop(hotel) - mixes.loc[hotel]).pow(2).sum(axis=1).pow(0.5)
        assert list(rows.place) == list(range(1, num_peers + 1))
        assert rows.peer.is_unique and rows.distance.is_monotonic_increasing
        np.testing.assert_allclose(rows.distance, distances.loc[rows.peer], atol=1e-12)
        assert (rows.distance <= np.sort(distances)[:num_peers] + 0.02).all()


def assert_matches_reference_k_means(result_df: DataFrame, mixes: pd.DataFrame) -> None:
    points, centroids = mixes.to_numpy(), np.eye(5)
    for _ in range(20):
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        labels = (distances <= distances.min(axis=1, keepdims=True) + 1e-12).argmax(
            axis=1
        )
        for label in set(labels):
            centroids[label] = points[labels == label].mean(axis=0)
    centroid_distances = (
        pytest.approx(distance, abs=1e-9)
        for distance in np.linalg.norm(points - centroids[labels], axis=1)
    )
    assert collect_sorted_rows(result_df) == list(
        zip(mixes.index, labels + 1, centroid_distances)
    )


def test_guest_sketches_merge_across_runs_within_error_bounds(spark, tmp_path):
    rng = random.Random(0)
    visits = [
        (
            min(int(rng.paretovariate(1)), 40),
            rng.choice([2016, 2017]),
            rng.randrange(25_000),
        )
        for _ in range(40_000)
    ]
    rows = [
        make_booking(hotel, f"{year}-05-05", 1, user_id=guest)
        for hotel, year, guest in visits
    ]
    excluded_rows = [
        make_booking(None, "2016-05-05", 1, user_id=1),
        make_booking(1, "2016-05-05", 1),
        make_booking(1, "2015-05-05", 1, user_id=1),
    ]
    bookings_path = table_path(
        write_tables(tmp_path / "data", bookings=rows + excluded_rows), "bookings"
    )
    sketches_path = str(tmp_path / "out")
    for year in (2016, 2017, 2017):
        sketch_guests(spark, bookings_path, sketches_path, [year])
    guests_by_group = {}
    for hotel, year, guest in visits:
        for group_key in ((hotel, year), (hotel, None), (None, year), (None, None)):
            guests_by_group.setdefault(group_key, []).append(guest)
    estimates = collect_sorted_rows(estimate_distinct_guests(spark, sketches_path))
    assert len(estimates) == len(guests_by_group)
    for hotel, year, booking_cnt, estimate in estimates:
        assert booking_cnt == len(guests_by_group[hotel, year])
        assert estimate == pytest.approx(
            len(set(guests_by_group[hotel, year])), rel=0.05, abs=2
        )


def test_guest_estimates_are_exact_for_low_cardinality_edge_cases(spark, awkward_dir):
    sql = """SELECT hotel_id, checkin_year, count(*), count(DISTINCT user_id) FROM stays
             WHERE checkin_year IN (2016, 2017) AND hotel_id IS NOT NULL AND user_id IS NOT NULL
             GROUP BY CUBE (hotel_id, checkin_year) ORDER BY ALL NULLS FIRST"""
    expected = [tuple(row.values()) for row in select(sql, awkward_dir)]
    assert collect_sorted_rows(approx_distinct_guests(spark, awkward_dir)) == expected


@pytest.mark.parametrize(
    ("size", "tile_size"), [(1, 400), (3, 400), (900, 400), (900, 10)]
)
def test_similar_hotels_handles_isolated_identical_and_dense_mixes(
    spark, size, tile_size
):
    rng = np.random.default_rng(size)
    identical = np.tile([0.5, 0.5, 0, 0, 0], (300, 1))
    dense = rng.dirichlet([900] * 5, 300)
    mixes = pd.DataFrame(
        np.concatenate([np.eye(5), identical, dense, rng.dirichlet([0.7] * 5, 295)])[
            :size
        ]
    )
    assert_approximate_nearest_neighbors(
        similar_hotels(create_mix_df(spark, mixes), tile_size=tile_size), mixes
    )


def test_segmentation_handles_ties_and_empty_cluster(spark):
    ties = [[0.5, 0.5, 0, 0, 0], [0, 0, 0.5, 0.5, 0]]
    mixes = pd.DataFrame(
        np.concatenate(
            [np.random.default_rng(0).dirichlet([3, 3, 1, 1, 0.01], 300), ties]
        )
    )
    assert_matches_reference_k_means(segment_hotels(create_mix_df(spark, mixes)), mixes)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_peers_and_segments_from_bookings(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    share_exprs = ", ".join(f"avg((tie_rank = {rank})::INT)" for rank in range(1, 6))
    sql = f"""SELECT hotel_id, {share_exprs} FROM counted
              WHERE checkin_year IN (2016, 2017) GROUP BY hotel_id HAVING count(*) >= 20 ORDER BY hotel_id"""
    mixes = pd.DataFrame(select(sql, data_dir)).set_index("hotel_id")
    assert_approximate_nearest_neighbors(approx_similar_hotels(spark, data_dir), mixes)
    assert_matches_reference_k_means(hotel_stay_mix_clusters(spark, data_dir), mixes)


def test_smoothing_matches_reference_fixed_point_iteration(spark, awkward_dir):
    sql = "SELECT hotel_id, withChildren, sum(COLUMNS('(data|stay)_cnt'))::INT FROM counted WHERE checkin_year = 2016"
    counts = (
        pd.DataFrame(select(f"{sql} GROUP BY ALL ORDER BY ALL", awkward_dir))
        .iloc[:, 2:]
        .to_numpy()
    )
    sizes, weights = counts.sum(axis=1, keepdims=True), np.ones(5)
    for _ in range(25):
        numerators = [
            sum(n / (n - 1 + weight) for n in column if n)
            for column, weight in zip(counts.T, weights)
        ]
        weights = weights * numerators / (sizes / (sizes - 1 + weights.sum())).sum()
    expected = np.column_stack([sizes, (counts + weights) / (sizes + weights.sum())])
    np.testing.assert_allclose(
        [row[2:] for row in collect_sorted_rows(profile_smoothing(spark, awkward_dir))],
        expected,
        rtol=1e-9,
    )


def test_demand_factors_match_reference_iterative_proportional_fitting(
    spark, awkward_dir
):
    sql = """SELECT hotel_id AS hotel, isodow(day) AS weekday, (ceil(avg_tmpr_c / 5) * 5)::INT AS band,
             coalesce(booking_cnt, 0) AS demand FROM readings LEFT JOIN checkins USING (hotel_id, day)"""
    cells = pd.DataFrame(select(sql, awkward_dir))
    factors = ["hotel", "weekday", "band"]
    weights = pd.DataFrame(1.0, cells.index, factors)
    expected = {}
    for factor in factors * 10:
        demand = cells.demand.groupby(cells[factor]).sum()
        fitted = (
            demand
            / weights.drop(columns=factor).prod(axis=1).groupby(cells[factor]).sum()
        ).fillna(0)
        weights[factor] = cells[factor].map(fitted)
        expected |= {
            (factor, level): (demand[level], pytest.approx(fitted[level], rel=1e-9))
            for level in demand.index
        }
    assert {
        row[:2]: row[2:]
        for row in collect_sorted_rows(temperature_demand_factors(spark, awkward_dir))
    } == expected


def test_classifier_beats_class_prior_baseline_without_label_leakage(spark, tmp_path):
    rng = random.Random(0)
    stay_weights_by_hotel = [
        [rng.gammavariate(0.6, 1) for _ in NIGHTS] for _ in range(40)
    ]
    rows = [
        make_booking(
            hotel,
            f"{year}-05-05",
            rng.choices(NIGHTS, stay_weights)[0],
            rng.randrange(2),
            date_time=instant("2016-01-01"),
        )
        for hotel, stay_weights in enumerate(stay_weights_by_hotel)
        for year in [2016, 2017] * 60
    ]
    masked_rows = [
        row | {"srch_co": None} if row["srch_ci"] > "2017" else row for row in rows
    ]

    def classify(name: str, bookings: list[dict]):
        data_dir = write_tables(tmp_path / name, bookings=bookings)
        return classify_stays(
            spark,
            *table_paths(data_dir, "bookings", "weather_log"),
            f"{data_dir}/model",
        )

    full_result = classify("seen", rows)
    masked_result = classify("unseen", masked_rows)
    assert (
        full_result.figures["log_loss"]
        < 0.85 * full_result.figures["overall_shares_log_loss"]
    )
    np.testing.assert_allclose(
        *(
            collect_sorted_rows(result.rows.drop("predicted_stay_type"))
            for result in (full_result, masked_result)
        )
    )


def test_classifier_returns_valid_probabilities_for_every_booking(
    spark, awkward_dir, small_hot_keys
):
    scored = collect_sorted_rows(stay_type_classifier(spark, awkward_dir))
    expected = select(
        "SELECT id FROM current_stays WHERE checkin_year = 2017 ORDER BY id",
        awkward_dir,
    )
    assert [row[0] for row in scored] == [row["id"] for row in expected]
    for _, label, *probabilities in scored:
        assert min(probabilities) > 0 and sum(probabilities) == pytest.approx(1)
        assert probabilities[
            [stay_type.label for stay_type in STAY_TYPES].index(label)
        ] == max(probabilities)


def test_classifier_returns_uniform_probabilities_without_training_data(
    spark, tmp_path
):
    scored_df = stay_type_classifier(
        spark,
        write_tables(tmp_path, bookings=[make_booking(None, "2017-05-05", 1, None)]),
    )
    assert collect_sorted_rows(scored_df)[0][2:] == pytest.approx([0.2] * 5)


def test_forecast_beats_yearly_mean_baseline_without_lookahead(spark, tmp_path):
    rng = np.random.default_rng(0)
    seasonal = {
        (hotel, week): rng.poisson(
            6 + 6 * math.sin(2 * math.pi * (week + 4 * hotel) / 52)
        )
        for hotel in range(12)
        for week in range(-80, 15)
    }
    newly_opened = {(20, week): 4 for week in range(-10, 13)}
    long_closed = {(21, -900): 1}
    not_yet_open = {(22, 1): 1}
    weekly_counts = Counter(seasonal | newly_opened | long_closed | not_yet_open)
    rows = [
        make_booking(hotel, str(DEFAULT_START + timedelta(7 * week + hotel % 7)), 1)
        for hotel, week in weekly_counts.elements()
    ]
    history = [row for row in rows if row["srch_ci"] < str(DEFAULT_START)]

    def forecast(name: str, bookings: list[dict]):
        data_dir = write_tables(tmp_path / name, bookings=bookings)
        return forecast_demand(
            spark, table_path(data_dir, "bookings"), f"{data_dir}/forecast"
        )

    full_result = forecast("full", rows + rows[-50:])
    history_result = forecast("blind", history)
    assert (
        full_result.figures["absolute_error"]
        < 0.8 * full_result.figures["yearly_mean_error"]
    )
    assert collect_sorted_rows(
        full_result.rows.drop("actual_cnt")
    ) == collect_sorted_rows(history_result.rows.drop("actual_cnt"))
    assert collect_sorted_rows(full_result.rows.drop("forecast_cnt")) == [
        (hotel, DEFAULT_START + timedelta(7 * week), weekly_counts[hotel, week])
        for hotel in [*range(12), 20, 21]
        for week in range(13)
    ]
    assert set(
        collect_sorted_rows(
            full_result.rows.where("hotel_id >= 20"), "hotel_id", "forecast_cnt"
        )
    ) == {(20, 4), (21, 0)}


def test_forecast_uses_seasonality_from_two_and_three_years_ago(spark):
    def make_season_bookings(
        hotel: int, years_back: int, bookings_per_week: int
    ) -> list[dict]:
        week_starts = (
            DEFAULT_START + timedelta(weeks=week - 52 * years_back)
            for week in range(13)
        )
        return [
            make_booking(hotel, str(week_start), 1)
            for week_start in week_starts
            for _ in range(bookings_per_week)
        ]

    rows = [
        *make_season_bookings(1, 1, 2),
        *make_season_bookings(2, 1, 2),
        *make_season_bookings(2, 2, 8),
        *make_season_bookings(3, 1, 2),
        *make_season_bookings(3, 3, 8),
    ]
    forecast_df = weekly_forecast(make_df(spark, "bookings", rows)).where(
        "week_start = DATE '2017-08-07'"
    )
    assert dict(
        collect_sorted_rows(forecast_df, "hotel_id", "forecast_cnt")
    ) == pytest.approx({1: 2, 2: 6, 3: 5})


def test_every_edge_case_hotel_with_history_gets_thirteen_finite_forecasts(
    spark, awkward_dir
):
    sql = "SELECT DISTINCT hotel_id FROM current_stays WHERE hotel_id IS NOT NULL AND checkin_date < '2017-07-03'"
    forecasts = collect_sorted_rows(
        hotel_demand_forecast(spark, awkward_dir), "hotel_id", "forecast_cnt"
    )
    assert Counter(hotel for hotel, _ in forecasts) == {
        row["hotel_id"]: 13 for row in select(sql, awkward_dir)
    }
    assert all(0 <= forecast < math.inf for _, forecast in forecasts)


@pytest.mark.parametrize("city", ["Wen", None])
def test_imputation_beats_forward_fill_baseline_without_holdout_leakage(
    spark, tmp_path, city
):
    rng, temperature, readings = random.Random(0), 0.0, []
    for day in (date(2016, 1, 1) + timedelta(n) for n in range(400)):
        temperature = 0.8 * temperature + rng.gauss(0, 2)
        readings += [
            (hotel, day, temperature + hotel / 4 + rng.gauss(0, 0.5))
            for hotel in range(-3, 7)
        ]

    def impute(name: str, held_out_shift: float):
        weather_records = [
            make_weather_record(
                hotel, str(day), value + held_out_shift * ((hotel + day.day) % 10 == 0)
            )
            for hotel, day, value in readings
        ]
        data_dir = write_tables(
            tmp_path / name,
            weather_log=weather_records,
            hotels=[{"hotel_id": n, "city": city} for n in range(-3, 7)],
        )
        return impute_temperatures(
            spark,
            *table_paths(data_dir, "bookings", "weather_log", "hotels"),
            f"{data_dir}/estimates",
        )

    original_result = impute("honest", 0)
    shifted_result = impute("tampered", 25)
    # One reading is held out per day. The first day is not evaluated because it has no earlier reading as a baseline.
    assert (original_result.rows.count(), original_result.figures["held_out_days"]) == (
        400,
        399,
    )
    assert (
        original_result.figures["mean_error_c"]
        < (0.5 if city else 0.9) * original_result.figures["last_reading_error_c"]
    )
    np.testing.assert_allclose(
        *(
            [row[-1] for row in collect_sorted_rows(result.rows)]
            for result in (original_result, shifted_result)
        ),
        atol=1e-9,
    )


def test_imputation_covers_held_out_and_missing_days_for_hotels_with_readings(
    spark, awkward_dir, small_hot_keys
):
    sql = """WITH split AS (SELECT *, (hotel_id::HUGEINT + dayofmonth(day)) % 10 = 0 AS held_out FROM readings)
        FROM (SELECT hotel_id, day, held_out FROM split WHERE held_out UNION ALL
              SELECT hotel_id, day, false FROM checkins ANTI JOIN readings USING (hotel_id, day)
              WHERE year(day) IN (2016, 2017))
        WHERE hotel_id IN (SELECT hotel_id FROM split WHERE NOT held_out) ORDER BY ALL"""
    estimates = collect_sorted_rows(temperature_imputation(spark, awkward_dir))
    assert [row[:3] for row in estimates] == [
        tuple(row.values()) for row in select(sql, awkward_dir)
    ]
    assert all(-90 <= row[3] <= 60 for row in estimates)


def test_anomalies_are_scored_against_per_hotel_baselines(spark):
    def make_stay(
        hotel: int,
        nights: int,
        adults: int = 2,
        booked_at: str = "2017-04-20",
        **fields,
    ) -> dict:
        return make_booking(
            hotel,
            "2017-05-05",
            nights,
            srch_adults_cnt=adults,
            date_time=instant(booked_at),
            **fields,
        )

    normal_stays = [
        make_stay(hotel, nights)
        for hotel, durations in [(1, [1, 2]), (2, [14, 28])]
        for nights in durations * 400
    ]
    anomalies = [
        make_stay(1, 28, id=-3),
        make_stay(1, 1, adults=40, id=-2),
        make_stay(2, 14, booked_at="2017-06-01", id=-1),
    ]
    scored_df = anomaly_scores(make_df(spark, "bookings", normal_stays + anomalies))
    assert collect_sorted_rows(scored_df.dropna(), "id", "main_reason") == [
        (-3, "length"),
        (-2, "party"),
        (-1, "lead_time"),
    ]


def test_party_size_outlier_is_flagged_at_hotel_with_twenty_stays(spark):
    def make_stay(hotel: int, index: int, adults: int, **fields) -> dict:
        booked_at = instant("2017-04-20") - timedelta(index)
        return make_booking(
            hotel,
            "2017-05-05",
            1 + index % 7,
            srch_adults_cnt=adults,
            date_time=booked_at,
            **fields,
        )

    normal_stays = [
        make_stay(hotel, index, 1 + index % 4)
        for hotel in range(30)
        for index in range(19)
    ]
    scored_df = anomaly_scores(
        make_df(spark, "bookings", [*normal_stays, make_stay(0, 0, 100, id=-1)])
    )
    assert collect_sorted_rows(scored_df.dropna(), "id", "main_reason") == [
        (-1, "party")
    ]


def test_every_valid_stay_gets_a_finite_anomaly_score(
    spark, awkward_dir, small_hot_keys
):
    scored = collect_sorted_rows(
        booking_anomaly_scores(spark, awkward_dir), "id", "anomaly_score"
    )
    assert [row[0] for row in scored] == [
        row["id"]
        for row in select("SELECT id FROM proper_stays ORDER BY id", awkward_dir)
    ]
    assert all(0 <= score < 20 for _, score in scored)
