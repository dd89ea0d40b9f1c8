"""K-nearest-neighbour search over multidimensional points in a bounded region.

The region is partitioned into *tiles* of a few hundred points each. A point's neighbours within its own tile bound its
search radius, so it probes only the few tiles within that radius. Each tile is searched with NumPy.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

_ROWS_PER_CHUNK = 256
_TILE_INDEX_SCHEMA = pa.schema({"block": pa.list_(pa.int64()), "tile": pa.int64()})
_PROBE_SCHEMA = "tile BIGINT, id BIGINT, position ARRAY<DOUBLE>"


def find_neighbour_candidates(
    points: DataFrame, k: int, block_side: float, tile_size: int, slack: float = 0
) -> DataFrame:
    """Return ``id``, ``neighbour`` and ``distance`` rows that include each query point's ``k`` nearest neighbours.

    Points have an ``id``, a ``position`` and a ``searching`` flag that marks query points. A neighbour may be omitted
    only if the candidate returned at its rank is at most ``slack`` farther away. Tiles consist of whole *blocks*, cubes
    with side length ``block_side``. The caller must bound both the number of blocks, which are collected and broadcast,
    and the number of points per block.
    """
    with_block = points.selectExpr(
        "*", f"transform(position, value -> floor(value / {block_side!r}D)) AS block"
    )
    sizes = sorted(with_block.groupBy("block").count().collect())
    tiles = list(
        _split_into_tiles(
            np.array([block for block, _ in sizes]),
            np.array([size for _, size in sizes]),
            tile_size,
        )
    )
    index_rows = [
        {"block": block, "tile": tile}
        for tile, blocks in enumerate(tiles)
        for block in blocks.tolist()
    ]
    tile_index = points.sparkSession.createDataFrame(
        pa.Table.from_pylist(index_rows, _TILE_INDEX_SCHEMA)
    )
    tiled = with_block.join(broadcast(tile_index), "block").drop("block")

    local_matches = _search_tiles(tiled.filter("searching"), tiled, k)
    radius = f"IF(size(distances) > {k}, array_max(distances) - {slack!r}D, double('Infinity')) AS reach"
    matches = _search_tiles(
        _plan_tile_probes(
            local_matches.selectExpr("tile", "id", "position", radius),
            tiles,
            block_side,
        ),
        tiled,
        k,
    )
    pairs = matches.selectExpr(
        "id", "inline(arrays_zip(neighbours, distances)) AS (neighbour, distance)"
    )
    return pairs.filter("neighbour != id")


def _split_into_tiles(
    blocks: np.ndarray, sizes: np.ndarray, tile_size: int
) -> Iterator[np.ndarray]:
    """Yield each tile's blocks, splitting at the weighted mean of the widest axis until tiles are small enough."""
    if len(blocks) > 1 and sizes.sum() > tile_size:
        axis_values = blocks[:, np.ptp(blocks, axis=0).argmax()]
        lower_mask = axis_values <= np.average(axis_values, weights=sizes)
        for mask in (lower_mask, ~lower_mask):
            yield from _split_into_tiles(blocks[mask], sizes[mask], tile_size)
    elif len(blocks):
        yield blocks


def _search_tiles(probes: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Add to each probe the ``k`` + 1 nearest points in its tile, possibly including itself, and their distances."""

    def search_tile(tile_probes: pa.Table, tile_points: pa.Table) -> pa.Table:
        if not len(tile_probes):
            return pa.table({})
        tile_points = tile_points.sort_by("neighbour")
        ids = tile_points["neighbour"].to_numpy()
        targets = np.array(tile_points["target"].to_pylist())
        neighbours, distances = [], []
        for chunk in tile_probes.to_batches(_ROWS_PER_CHUNK):
            distance_matrix = np.linalg.norm(
                np.array(chunk["position"].to_pylist())[:, None] - targets, axis=2
            )
            nearest = np.argpartition(distance_matrix, min(k, len(ids) - 1))[:, : k + 1]
            neighbours += ids[nearest].tolist()
            distances += np.take_along_axis(distance_matrix, nearest, axis=1).tolist()
        return tile_probes.append_column("neighbours", [neighbours]).append_column(
            "distances", [distances]
        )

    probes_by_tile = probes.select("tile", "id", "position").groupBy("tile")
    points_by_tile = points.selectExpr(
        "tile AS home", "id AS neighbour", "position AS target"
    ).groupBy("home")
    return probes_by_tile.cogroup(points_by_tile).applyInArrow(
        search_tile,
        f"{_PROBE_SCHEMA}, neighbours ARRAY<BIGINT>, distances ARRAY<DOUBLE>",
    )


def _plan_tile_probes(
    points: DataFrame, tiles: list[np.ndarray], block_side: float
) -> DataFrame:
    """Return a probe row for each point's own tile and for every tile whose bounding box is within its ``reach``."""
    low = np.array([blocks.min(axis=0) for blocks in tiles]) * block_side
    high = np.array([blocks.max(axis=0) + 1 for blocks in tiles]) * block_side

    def plan_tile(queries: pa.Table) -> pa.Table:
        origins = np.array(queries["position"].to_pylist())
        radii = queries["reach"].to_numpy()
        is_own_tile = np.arange(len(low)) == queries["tile"][0].as_py()
        tile_gaps = np.maximum(
            low - origins.max(axis=0), origins.min(axis=0) - high
        ).clip(0)
        nearby_tiles = np.flatnonzero(
            is_own_tile | (np.linalg.norm(tile_gaps, axis=1) < radii.max())
        )
        gaps = np.maximum(
            low[nearby_tiles] - origins[:, None], origins[:, None] - high[nearby_tiles]
        ).clip(0)
        query_idx, tile_idx = np.nonzero(
            is_own_tile[nearby_tiles] | (np.linalg.norm(gaps, axis=2) < radii[:, None])
        )
        return (
            queries.select(["id", "position"])
            .take(query_idx)
            .add_column(0, "tile", [nearby_tiles[tile_idx]])
        )

    return points.groupBy("tile").applyInArrow(plan_tile, _PROBE_SCHEMA)
