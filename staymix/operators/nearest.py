"""An exact nearest-neighbour join that uses an adaptive grid to stay efficient in dense regions.

A plain grid join pairs every query with every point in the surrounding cells, which is quadratic in a dense city. Here
a cell with more than a few dozen points is recursively split in four along each axis. Queries traverse the resulting
tree and prune every cell that is farther away than a point already known to exist. Only the points in the remaining
leaf cells are paired with a query, and no true neighbour is missed. Points outside the dense cells use the plain grid
join, so one dense city doesn't increase the cost of searching elsewhere.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from staymix.functions import exprs, named_exprs
from staymix.operators.skew import HotKeys, find_hot_keys, lookup_join, salted_join
from staymix.sources.scratch import materialize

# Each level adds this many bits to a cell's index along each axis.
_BITS_PER_LEVEL = 2
_LEVELS_PER_PASS = 3
# At this depth, the cell size reaches the limit of double precision.
_DEEPEST_LEVEL = 24
# Tolerance as a fraction of the search radius, so that floating-point error doesn't prune valid candidates.
_DISTANCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NearestNeighbourSearch:
    """Search for each query's nearest point within radius ``reach``, by Euclidean distance on a plane or a sphere.

    Queries are unique by ``query_key`` and have an ``origin``, points have a ``position``, and both are arrays of
    ``dimensions`` doubles. A query only matches points with the same values in the ``within`` columns. Splitting
    cells can't separate points at the same position, so the caller must deduplicate points by position.
    """

    query_key: Sequence[str]
    dimensions: int
    reach: float
    within: Sequence[str] = ()
    cell_capacity: int = 64

    def candidates(self, queries: DataFrame, points: DataFrame) -> DataFrame:
        """Return candidate query-point pairs that include each query's nearest point and all ties.

        Both inputs are read more than once.
        """
        key = self._cell_key
        probes = self._probe_top_cells(queries)
        cell_points = self._place(self._unpack(points, "position"), 0, 0)
        cell_counts = cell_points.groupBy(*key).count()
        dense_cells = materialize(
            cell_counts.filter(f"count > {self.cell_capacity}").select(*key),
            "crowded-cells",
        )
        hot = find_hot_keys(probes, key)
        if dense_cells.isEmpty():
            return self._pair(probes, cell_points, hot)
        dense_points = materialize(
            lookup_join(cell_points, dense_cells, key, "left_semi").drop(
                "cell", "level"
            ),
            "crowded-points",
        )
        dense_pairs = self._search_crowds(
            lookup_join(probes, dense_cells, key, "left_semi"), dense_points
        )
        return self._pair(
            probes, lookup_join(cell_points, dense_cells, key, "left_anti"), hot
        ).unionByName(dense_pairs)

    def within_reach(self, queries: DataFrame, points: DataFrame) -> DataFrame:
        """Return all pairs within ``reach`` using a plain grid join. Only use this for sparse queries and points."""
        cell_points = self._place(self._unpack(points, "position"), 0, 0)
        return self._pair(self._probe_top_cells(queries), cell_points, hot=None)

    @property
    def _cell_key(self) -> list[str]:
        return [*self.within, "cell"]

    def _each_axis(self, template: str) -> list[str]:
        return [template.format(axis=axis) for axis in range(self.dimensions)]

    def _per_axis(self, template: str, separator: str = ", ") -> str:
        return separator.join(self._each_axis(template))

    def _unpack(self, df: DataFrame, column: str) -> DataFrame:
        """Expand a coordinate array into one column per axis, which is much faster than accessing array elements."""
        return df.selectExpr(
            f"* EXCEPT ({column})",
            *self._each_axis(f"{column}[{{axis}}] AS {column}{{axis}}"),
        )

    def _length(self, offset: str) -> str:
        return f"sqrt({self._per_axis(f'pow({offset}, 2)', ' + ')})"

    def _within_bound(self, offset: str) -> str:
        return (
            f"{self._length(offset)} <= bound + {self.reach * _DISTANCE_TOLERANCE!r}D"
        )

    def _probe_top_cells(self, queries: DataFrame) -> DataFrame:
        """Explode each query into the top-level cells in range: two per axis, as cells are ``2 * reach`` wide."""
        cell_size = f"{2 * self.reach!r}D"
        radius = f"{self.reach * (1 + _DISTANCE_TOLERANCE)!r}D"
        probes = self._unpack(queries, "origin")
        for axis in range(self.dimensions):
            index_range = f"floor((origin{axis} - {radius}) / {cell_size}), floor((origin{axis} + {radius}) / {cell_size})"
            probes = probes.selectExpr(
                "*", f"explode(sequence({index_range})) AS _index{axis}"
            )
        cell = f"array({self._per_axis('_index{axis}')}, 0L) AS cell"
        return probes.selectExpr(
            f"* EXCEPT ({self._per_axis('_index{axis}')})",
            cell,
            f"{self.reach!r}D AS bound",
        )

    def _place(self, points: DataFrame, min_level: int, max_level: int) -> DataFrame:
        """Return one row per point and level with its ``cell``: an index for each axis, followed by the level."""
        scale = f"shiftleft(1L, level * {_BITS_PER_LEVEL})"
        indexes = self._per_axis(
            f"floor(position{{axis}} / {2 * self.reach!r}D * {scale})"
        )
        with_level = points.selectExpr(
            "*", f"explode(sequence({min_level}, {max_level})) AS level"
        )
        return with_level.selectExpr("*", f"array({indexes}, level) AS cell")

    def _search_crowds(self, probes: DataFrame, points: DataFrame) -> DataFrame:
        """Return candidate pairs for the points in dense top-level cells."""
        cells, depth = self._cells(points)
        leaf_cells = cells.filter(
            f"box.size <= {self.cell_capacity} OR level = {depth}"
        )
        leaf_probes = self._descend(probes, cells, depth)
        leaf_points = lookup_join(
            self._place(points, 1, depth), leaf_cells, self._cell_key, "left_semi"
        )
        return self._pair(
            leaf_probes, leaf_points, find_hot_keys(leaf_probes, self._cell_key)
        )

    def _cells(self, points: DataFrame) -> tuple[DataFrame, int]:
        """Return the cell tree (dense top-level cells and the children of every dense cell) and its depth."""
        points = points.select(*self.within, *self._each_axis("position{axis}"))
        passes = []
        min_level = 0
        max_level = _LEVELS_PER_PASS
        while True:
            cells = materialize(self._describe(points, min_level, max_level), "cells")
            passes.append(cells)
            needs_split = f"level = {max_level} AND box.size > {self.cell_capacity}"
            depth, has_dense_leaves = cells.selectExpr(
                "max(level)", f"bool_or({needs_split})"
            ).first()
            if not has_dense_leaves or max_level >= _DEEPEST_LEVEL:
                return _union(passes), depth or 0
            dense_points = lookup_join(
                self._place(points, max_level, max_level),
                cells.filter(needs_split),
                self._cell_key,
                "left_semi",
            )
            points = materialize(dense_points.select(*points.columns), "crowded-points")
            min_level = max_level + 1
            max_level = max_level + _LEVELS_PER_PASS

    def _describe(self, points: DataFrame, min_level: int, max_level: int) -> DataFrame:
        """Compute each cell's ``parent`` and its ``box``, which holds the point count and bounding box."""
        bounds = self._per_axis(
            "min(position{axis}) AS low{axis}, max(position{axis}) AS high{axis}"
        )
        box = f"struct(count(*) AS size, {bounds}) AS box"
        boxes = (
            self._place(points, min_level, max_level)
            .groupBy(*self._cell_key, "level")
            .agg(*exprs(box))
        )
        parent_indexes = self._per_axis(
            f"shiftright(cell[{{axis}}], {_BITS_PER_LEVEL})"
        )
        cells = boxes.selectExpr("*", f"array({parent_indexes}, level - 1) AS parent")
        if min_level == max_level:
            return cells
        parent_size = f"sum(box.size) OVER (PARTITION BY {', '.join([*self.within, 'parent'])}) AS in_parent"
        return (
            cells.selectExpr("*", parent_size)
            .filter(f"in_parent > {self.cell_capacity}")
            .drop("in_parent")
        )

    def _descend(self, probes: DataFrame, cells: DataFrame, depth: int) -> DataFrame:
        """Find the leaf cells that may contain each query's neighbour. A query stops once all its cells are leaves."""
        frontier = lookup_join(
            probes,
            cells.filter("level = 0").drop("level", "parent"),
            self._cell_key,
            "inner",
        )
        should_descend = f"bool_or(box.size > {self.cell_capacity}) OVER (PARTITION BY {', '.join(self.query_key)})"
        child_columns = named_exprs(
            cell="coalesce(child.cell, cell)", box="coalesce(child.box, box)"
        )
        finished = []
        for level in range(depth + 1):
            candidate_cells = materialize(
                self._prune(frontier).selectExpr("*", f"{should_descend} AS goes_on"),
                "frontier",
            )
            if level == depth:
                finished.append(candidate_cells)
                break
            finished.append(candidate_cells.filter("NOT goes_on"))
            next_level_cells = cells.filter(f"level = {level + 1}")
            children = next_level_cells.selectExpr(
                *self.within, "parent AS cell", "struct(cell, box) AS child"
            )
            expanded = lookup_join(
                candidate_cells.filter("goes_on"), children, self._cell_key
            )
            frontier = expanded.withColumns(child_columns).drop("child", "goes_on")
        return _union(finished).drop("box", "goes_on")

    def _pair(
        self, probes: DataFrame, cell_points: DataFrame, hot: HotKeys | None
    ) -> DataFrame:
        pairs = salted_join(probes, cell_points, self._cell_key, hot, "inner")
        matches = pairs.filter(self._within_bound("position{axis} - origin{axis}"))
        return matches.drop(
            "cell",
            "level",
            "bound",
            *self._each_axis("origin{axis}"),
            *self._each_axis("position{axis}"),
        )

    def _prune(self, frontier: DataFrame) -> DataFrame:
        """Tighten each query's ``bound`` to the minimum far-corner distance of its cells, and prune cells beyond it."""
        low_offset = "box.low{axis} - origin{axis}"
        high_offset = "origin{axis} - box.high{axis}"
        in_range = self._within_bound(f"greatest({low_offset}, {high_offset}, 0)")
        max_distance = self._length(f"least({low_offset}, {high_offset})")
        bound = f"least(bound, min({max_distance}) OVER (PARTITION BY {', '.join(self.query_key)}))"
        return (
            frontier.filter(in_range)
            .withColumns(named_exprs(bound=bound))
            .filter(in_range)
        )


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
