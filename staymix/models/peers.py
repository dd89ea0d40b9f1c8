"""Approximate nearest-neighbour search for hotels with a similar stay mix, regardless of location.

Mixes are binned on a grid whose cell diagonal is within the error tolerance, so hotels in one bin are interchangeable.
Each bin keeps only enough representatives to fill one hotel's peer list. Hotels in a full bin take their peers from
that bin, and all others search the representatives. With the default of five peers, at most six hotels per bin enter
the search, however many share a mix.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from staymix.functions import exprs
from staymix.functions.stays import TIE_BREAK_ORDER
from staymix.models.mixes import distance, compute_hotel_mixes
from staymix.operators.skew import lookup_join
from staymix.operators.tiles import find_neighbour_candidates
from staymix.sources.scratch import materialize
from staymix.sources.tables import read_tables

# Maximum amount by which a peer's distance exceeds that of the exact nearest neighbour at the same rank.
TOLERANCE = 0.02

# Shares sum to 1, so mixes can be projected to one fewer dimension while preserving distances.
_DIMENSIONS = len(TIE_BREAK_ORDER) - 1
_BIN_SIDE = TOLERANCE / math.sqrt(_DIMENSIONS)
# Gives 256 bins per block, and fewer than 100,000 blocks across all possible mixes.
_BLOCK_SIDE = 4 * _BIN_SIDE


def similar_hotels(
    mixes: DataFrame, num_peers: int = 5, tile_size: int = 400
) -> DataFrame:
    """Return each hotel's approximate nearest neighbours, ranked by exact distance."""
    projected = mixes.selectExpr(
        "hotel_id AS id", f"{_helmert_coordinates('mix')} AS position"
    )
    binned = projected.selectExpr(
        "*", f"transform(position, value -> floor(value / {_BIN_SIDE!r}D)) AS bin"
    )

    numbered = binned.selectExpr(
        "*", "row_number() OVER (PARTITION BY bin ORDER BY id) AS place"
    )
    grouped = numbered.filter(f"place <= {num_peers + 1}").groupBy("bin")
    agg_exprs = exprs(
        "collect_list(struct(id, position)) AS stand_ins",
        f"count(*) > {num_peers} AS is_full",
    )
    bins = materialize(grouped.agg(*agg_exprs), "stand-ins")

    same_bin_pairs = lookup_join(
        binned, bins.filter("is_full"), ["bin"], "inner"
    ).selectExpr("*", "explode(stand_ins) AS mate")
    distance_expr = distance("position", "mate.position", _DIMENSIONS)
    representatives = bins.selectExpr("inline(stand_ins)", "NOT is_full AS searching")
    candidates = find_neighbour_candidates(
        representatives, num_peers, _BLOCK_SIDE, tile_size, slack=TOLERANCE
    )
    pairs = candidates.union(
        same_bin_pairs.filter("mate.id != id").selectExpr(
            "id", "mate.id", distance_expr
        )
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY id ORDER BY distance, neighbour) AS peer_rank"
    )
    ranked = pairs.selectExpr(
        "id AS hotel_id", rank_expr, "neighbour AS peer_hotel_id", "distance"
    )
    return ranked.filter(f"peer_rank <= {num_peers}")


def approx_similar_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five peers for each hotel with at least 20 warm-day bookings in 2016 and 2017."""
    return similar_hotels(
        compute_hotel_mixes(*read_tables(spark, data_dir, "bookings", "weather_log"))
    )


def _helmert_coordinates(mix: str) -> str:
    """Return a SQL expression projecting a mix onto an orthonormal basis of the hyperplane containing all mixes."""
    shares = [f"{mix}[{index}]" for index in range(len(TIE_BREAK_ORDER))]
    contrasts = (
        f"({' + '.join(shares[:n])} - {n} * {shares[n]}) / sqrt({n * (n + 1)})"
        for n in range(1, len(shares))
    )
    return f"array({', '.join(contrasts)})"
