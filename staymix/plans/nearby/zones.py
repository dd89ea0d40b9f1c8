"""Cluster neighbouring hotels into zones that could share one weather feed.

Space is divided into cubic grid cells (the ``patch`` column), small enough that all hotels in a cell are linked. Zones
are the connected components of these cells. Most cell pairs are resolved using one representative hotel per cell or
their bounding boxes. The rest use a nearest-neighbour search from each hotel in one cell to the other cell. This
avoids enumerating all hotel pairs in dense cities.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from staymix.functions import exprs
from staymix.functions.geo import (
    EARTH_RADIUS_KM,
    cartesian_km,
    chord_km,
    great_circle_km,
    has_valid_coordinates,
)
from staymix.operators.components import connected_components
from staymix.operators.nearest import NearestNeighbourSearch
from staymix.operators.skew import HotKeys, find_hot_keys, lookup_join, salted_join
from staymix.operators.weather import get_current_readings
from staymix.sources.scratch import materialize
from staymix.sources.tables import read_tables

_AXES = range(3)
# A cell ID encodes its three grid indexes as digits in this base.
_CELLS_PER_AXIS = 2**21
_MIN_LINK_KM = 4 * EARTH_RADIUS_KM / _CELLS_PER_AXIS
# Relative safety margin for Euclidean shortcuts, so that only great-circle distance decides borderline cases.
_MARGIN = 1e-6


def zones(hotels: DataFrame, log: DataFrame, link_km: float = 2) -> DataFrame:
    """Return each hotel's zone ID (the zone's lowest ``hotel_id``), zone size and count of hotels with readings."""
    if link_km < _MIN_LINK_KM:
        raise ValueError(f"link_km must be at least {_MIN_LINK_KM:.3f}")
    reporting_hotels = (
        get_current_readings(log).groupBy("hotel_id").agg(*exprs("true AS reports"))
    )
    hotel_cells = materialize(
        _assign_grid_cells(hotels, link_km).join(reporting_hotels, "hotel_id", "left"),
        "patches",
    )
    hot_keys = find_hot_keys(hotel_cells, ["patch"])

    sites = hotel_cells.filter("patch IS NOT NULL").select("patch", "site")
    components = connected_components(
        _find_cell_edges(sites, hot_keys, link_km)
    ).withColumnRenamed("node", "patch")
    labelled = salted_join(hotel_cells, components, ["patch"], hot_keys)
    members = materialize(
        labelled.selectExpr(
            "hotel_id", "reports", "coalesce(component, patch) AS zone"
        ),
        "zones",
    )

    agg_exprs = exprs(
        "min(hotel_id) AS zone_id",
        "count(*) AS zone_size",
        "count(reports) AS reporting_cnt",
    )
    return lookup_join(
        members, members.groupBy("zone").agg(*agg_exprs), ["zone"]
    ).selectExpr(
        "hotel_id",
        "coalesce(zone_id, hotel_id) AS zone_id",
        "coalesce(zone_size, 1) AS zone_size",
        "coalesce(reporting_cnt, int(reports), 0) AS reporting_cnt",
    )


def weather_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hotels into zones using single linkage with a maximum link distance of 2 km."""
    return zones(*read_tables(spark, data_dir, "hotels", "weather_log"))


def _assign_grid_cells(hotels: DataFrame, link_km: float) -> DataFrame:
    cell_size = chord_km(link_km) / math.sqrt(3) * (1 - _MARGIN)
    x, y, z = (
        f"floor({cartesian_km('site')}[{axis}] / {cell_size!r}D)" for axis in _AXES
    )
    cell_expr = f"IF({has_valid_coordinates('site')}, ({x} * {_CELLS_PER_AXIS} + {y}) * {_CELLS_PER_AXIS} + {z}, NULL) AS patch"
    return hotels.selectExpr(
        "hotel_id", "struct(latitude, longitude) AS site"
    ).selectExpr("*", cell_expr)


def _find_cell_edges(
    sites: DataFrame, hot_keys: HotKeys | None, link_km: float
) -> DataFrame:
    """Return edges between cells that have a pair of hotels within ``link_km`` of each other."""
    is_linked = f"{great_circle_km('site', 'other_site')} <= {link_km}"
    candidate_pairs = materialize(
        _find_candidate_cell_pairs(sites, chord_km(link_km) * (1 + _MARGIN)),
        "close-patches",
    )
    unresolved_pairs = candidate_pairs.filter(f"NOT ({is_linked})").select(
        "patch", "target"
    )
    distinct_sites = sites.distinct()
    queries = materialize(
        salted_join(distinct_sites, unresolved_pairs, ["patch"], hot_keys, "inner"),
        "unsettled-sites",
    )
    nearest = NearestNeighbourSearch(
        ["target", "site"], len(_AXES), chord_km(link_km), within=["target"]
    ).candidates(
        queries.selectExpr("*", f"{cartesian_km('site')} AS origin"),
        distinct_sites.selectExpr(
            "patch AS target",
            "site AS other_site",
            f"{cartesian_km('site')} AS position",
        ),
    )
    return (
        candidate_pairs.unionByName(nearest)
        .filter(is_linked)
        .selectExpr("patch AS a", "target AS b")
    )


def _find_candidate_cell_pairs(sites: DataFrame, radius_km: float) -> DataFrame:
    """Return cell pairs (``patch`` < ``target``) with bounding boxes within ``radius_km``, plus one site per cell."""
    bounds = ", ".join(
        f"min(position[{axis}]) AS low{axis}, max(position[{axis}]) AS high{axis}"
        for axis in _AXES
    )
    positions = sites.selectExpr("*", f"{cartesian_km('site')} AS position")
    cells = positions.groupBy("patch").agg(
        *exprs("min(site) AS site", f"struct({bounds}) AS box")
    )
    target_cells = cells.toDF("target", "other_site", "other_box")
    # Sites in two linked cells are at most the link distance plus two cell diagonals apart.
    pairs = NearestNeighbourSearch(["patch"], len(_AXES), 3 * radius_km).within_reach(
        cells.selectExpr("*", f"{cartesian_km('site')} AS origin"),
        target_cells.selectExpr("*", f"{cartesian_km('other_site')} AS position"),
    )
    squared_gaps = (
        f"pow(greatest(box.low{axis} - other_box.high{axis}, other_box.low{axis} - box.high{axis}, 0), 2)"
        for axis in _AXES
    )
    return pairs.filter(
        f"target > patch AND sqrt({' + '.join(squared_gaps)}) <= {radius_km!r}D"
    ).drop("box", "other_box")
