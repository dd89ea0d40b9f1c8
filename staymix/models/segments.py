"""Segment hotels by their full stay mix, using k-means initialized with one one-hot centroid per stay type.

Fixed initial centroids make segment numbers comparable across runs. MLlib's k-means doesn't accept initial centroids.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from staymix.functions import doubles, exprs
from staymix.functions.stays import TIE_BREAK_ORDER
from staymix.models.mixes import distance, compute_hotel_mixes
from staymix.sources.tables import read_tables

# Centroid distances within this tolerance are treated as tied. Ties go to the lowest segment number.
_TIE_TOLERANCE = 1e-12


def segment_hotels(mixes: DataFrame, iterations: int = 20) -> DataFrame:
    """Return each hotel's ``segment`` and distance to its centroid. Each iteration is one pass over the hotels."""
    axes = range(len(TIE_BREAK_ORDER))
    mean_exprs = exprs(f"array({', '.join(f'avg(mix[{axis}])' for axis in axes)})")
    centroids = np.eye(len(TIE_BREAK_ORDER)).tolist()
    for _ in range(iterations):
        assigned = _assign_nearest_centroid(mixes, centroids)
        means = dict(assigned.groupBy("segment").agg(*mean_exprs).collect())
        previous, centroids = centroids, [
            means.get(segment, centroid)
            for segment, centroid in enumerate(centroids, start=1)
        ]
        if centroids == previous:
            break
    with_centroid = assigned.selectExpr(
        "*", f"element_at({_matrix_literal(centroids)}, segment) AS centre"
    )
    return with_centroid.selectExpr(
        "hotel_id", "segment", f"{distance('mix', 'centre')} AS distance"
    )


def hotel_stay_mix_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hotels with at least 20 warm-day bookings in 2016 and 2017 into five segments."""
    return segment_hotels(
        compute_hotel_mixes(*read_tables(spark, data_dir, "bookings", "weather_log"))
    )


def _matrix_literal(rows: Sequence[Sequence[float]]) -> str:
    return f"array({', '.join(map(doubles, rows))})"


def _assign_nearest_centroid(
    mixes: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    with_distances = mixes.selectExpr(
        "*",
        f"transform({_matrix_literal(centroids)}, centre -> {distance('mix', 'centre')}) AS gaps",
    )
    nearest = f"array_position(transform(gaps, gap -> gap <= array_min(gaps) + {_TIE_TOLERANCE}), true)"
    return with_distances.selectExpr("hotel_id", "mix", f"int({nearest}) AS segment")
