"""Exact point-in-polygon tests implemented as an equi-join on map tiles.

Uses ray casting: a point is inside a ring if a ray cast to its right crosses an odd number of
edges. Within a tile, the crossing parity can be computed from the few nearby edges:

* An edge to the right of the tile's column is crossed if exactly one endpoint is above the point.
  Shared endpoints cancel along a chain of such edges, so only the endpoints of exiting edges
  matter: those that cross the column's right boundary.
* Exiting edges above the tile always count as crossings, and those below it never do.

For each tile and ring, the index therefore stores a count of exiting edges above the tile and a
list of nearby edges. Interior tiles store no edges, however complex the shape's boundary is.
Unlike polygon clipping, this adds no edges at tile boundaries where points could be missed.
"""

import math
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from quayside.functions import geometry
from quayside.functions.sql import exprs, with_exprs
from quayside.operators.joins import lookup_join
from quayside.plans.scratch import checkpoint, materialize
from quayside.sources.tables import Table
from quayside.sources.warehouse import Warehouse

_MIN_TILES = 1024
_MAX_TILES_PER_AXIS = 2**30

# Fraction of rings allowed to extend past each side of the tiled extent, so that a single
# outlier vertex does not inflate the tile size.
_OUTLIER_FRACTION = 0.02

_CROSS_PRODUCT = "((e.x2 - e.x1) * (_y - e.y1) - (e.y2 - e.y1) * (_x - e.x1))"
_ON_EDGE = f"""_x >= e.x1 AND _x <= e.x2
    AND _y >= least(e.y1, e.y2) AND _y <= greatest(e.y1, e.y2) AND {_CROSS_PRODUCT} = 0"""
_RAY_CROSSES_EDGE = (
    f"((e.y1 > _y) <> (e.y2 > _y) AND ({_CROSS_PRODUCT} > 0) = (e.y2 > e.y1))"
)

# Evaluates to 1 inside the ring, 0 outside it and null on its boundary.
_RING_PARITY = f"""aggregate(ring.edges, ring.crossings, (n, e) ->
    IF({_ON_EDGE}, NULL, n + int({_RAY_CROSSES_EDGE} <> (e.leaves AND e.y2 > _y)))) % 2"""
_CONTAINING_OUTER_RINGS = (
    f"filter(_rings, ring -> ring.ring_no = 0 AND {_RING_PARITY} = 1)"
)
_IN_OR_ON_A_HOLE = f"""exists(_rings, ring ->
    ring.ring_no > 0 AND ring.polygon_key = outline.polygon_key AND NOT {_RING_PARITY} <=> 0)"""
_CONTAINING_IDS = (
    f"filter({_CONTAINING_OUTER_RINGS}, outline -> NOT {_IN_OR_ON_A_HOLE}).id"
)


@dataclass(frozen=True)
class _Tiling:
    """A square tile grid over a bounding box. Coordinates outside it are clamped to edge tiles."""

    west: float = 0.0
    east: float = 0.0
    south: float = 0.0
    north: float = 0.0
    size: float = 1.0

    @classmethod
    def fit(cls, rings: DataFrame, tiles: int | None) -> "_Tiling":
        """Fit a grid so ring bounding boxes cover about `tiles` tiles (default: one per vertex)."""
        bounds = rings.selectExpr(
            f"percentile_approx(min_x, {_OUTLIER_FRACTION})",
            f"percentile_approx(max_x, {1 - _OUTLIER_FRACTION})",
            f"percentile_approx(min_y, {_OUTLIER_FRACTION})",
            f"percentile_approx(max_y, {1 - _OUTLIER_FRACTION})",
        ).first()
        if bounds[0] is None:
            return cls()
        extent = cls(*bounds)
        width = f"({extent._from_west('max_x')} - {extent._from_west('min_x')})"
        height = f"({extent._from_south('max_y')} - {extent._from_south('min_y')})"
        num_vertices, area, span = rings.selectExpr(
            "sum(size(ring))", f"sum({width} * {height})", f"sum({width} + {height})"
        ).first()
        tiles = tiles or max(num_vertices, _MIN_TILES)
        min_tile_size = (
            max(extent.east - extent.west, extent.north - extent.south)
            / _MAX_TILES_PER_AXIS
        )
        return cls(
            *bounds, max(math.sqrt(area / tiles), span / tiles, min_tile_size) or 1.0
        )

    def column(self, x: str) -> str:
        return f"floor({self._from_west(x)} / {self.size!r}D)"

    def row(self, y: str) -> str:
        return f"floor({self._from_south(y)} / {self.size!r}D)"

    def key(self, column: str, row: str) -> str:
        num_columns = math.floor((self.east - self.west) / self.size) + 1
        return f"({row} * {num_columns} + {column})"

    def key_at(self, x: str, y: str) -> str:
        """Return SQL for a point's tile key, which is null unless both coordinates are finite."""
        is_finite = f"abs({x}) < double('infinity') AND abs({y}) < double('infinity')"
        return f"IF({is_finite}, {self.key(self.column(x), self.row(y))}, NULL)"

    def _from_west(self, x: str) -> str:
        return f"greatest(least({x}, {self.east!r}D) - {self.west!r}D, 0D)"

    def _from_south(self, y: str) -> str:
        return f"greatest(least({y}, {self.north!r}D) - {self.south!r}D, 0D)"


class ShapeIndex:
    """A spatial index for point-in-polygon lookups, built once and reusable across tables.

    `shapes` has an ID column and a `geometry`; IDs need not be unique. A shape contains a point if
    the point is strictly inside a polygon's exterior ring and not in or on that polygon's holes.
    """

    def __init__(
        self, shapes: DataFrame, id_column: str, tiles: int | None = None
    ) -> None:
        self._tiling, index_df = _tiled(shapes, id_column, tiles)
        self._tiles = materialize(index_df)

    def with_ids(self, points: DataFrame, x: str, y: str, name: str) -> DataFrame:
        """Add an array of the distinct IDs of shapes containing (x, y); null or empty if none do.

        Each point joins to at most one index row, so there is no fan-out. Points are not shuffled
        as long as the index is small enough to broadcast.
        """
        return self._with_matches(points, x, y, name, "array_distinct")

    def with_lowest_id(self, points: DataFrame, x: str, y: str, name: str) -> DataFrame:
        """Add the lowest ID among shapes containing (x, y), or null if none do."""
        return self._with_matches(points, x, y, name, "array_min")

    def _with_matches(
        self, points: DataFrame, x: str, y: str, name: str, array_func: str
    ) -> DataFrame:
        keyed_df = points.selectExpr("*", f"{x} AS _x", f"{y} AS _y")
        keyed_df = keyed_df.selectExpr(
            "*", f"{self._tiling.key_at('_x', '_y')} AS _tile"
        )
        # The single-element explode blocks filter pushdown, which would repeat the containment test.
        return lookup_join(keyed_df, self._tiles, ["_tile"]).selectExpr(
            *points.columns,
            f"explode(array({array_func}({_CONTAINING_IDS}))) AS {name}",
        )


class StoredShapeIndex(ShapeIndex):
    """A `ShapeIndex` persisted in a warehouse and rebuilt only when `shapes` changes.

    The tiles, tiling parameters and source digest (`compute_shapes_digest`) are written atomically.
    """

    def __init__(
        self, warehouse: Warehouse, table: Table, shapes: DataFrame, id_column: str
    ) -> None:
        digest = compute_shapes_digest(shapes, id_column)
        if warehouse.label(table) != digest:
            tiling, index_df = _tiled(shapes, id_column, None)
            warehouse.replace(
                table, index_df.withColumn("tiling", lit([*astuple(tiling)])), digest
            )
        stored_df = warehouse.read(table)
        (tiling,) = stored_df.select("tiling").first() or ([],)
        self._tiling = _Tiling(*tiling)
        self._tiles = stored_df.drop("tiling")


def define_index_table(namespace: str, name: str) -> Table:
    """Define the backing table for a `StoredShapeIndex` with integer shape IDs."""
    edge_type = (
        "struct<x1: double, y1: double, x2: double, y2: double, leaves: boolean>"
    )
    ring_fields = f"id: bigint, polygon_key: bigint, ring_no: int, crossings: int, edges: array<{edge_type}>"
    columns = {
        "_tile": "bigint",
        "_rings": f"array<struct<{ring_fields}>>",
        "tiling": "array<double>",
    }
    return Table(namespace, name, columns)


def compute_shapes_digest(shapes: DataFrame, id_column: str) -> str:
    """Return a hash of the (ID, geometry) pairs, ignoring row order and duplicates."""
    ring_sizes = (
        "transform(geometry, polygon -> transform(polygon, ring -> size(ring)))"
    )
    hashes_df = shapes.selectExpr(
        f"xxhash64({id_column}, geometry, {ring_sizes}) AS hash"
    ).distinct()
    return hashes_df.selectExpr("lower(hex(coalesce(bit_xor(hash), 0)))").first()[0]


def _tiled(
    shapes: DataFrame, id_column: str, tiles: int | None
) -> tuple[_Tiling, DataFrame]:
    rings_df = (
        shapes.filter(f"{id_column} IS NOT NULL")
        .selectExpr(f"{id_column} AS id", "explode_outer(geometry) AS polygon")
        .selectExpr("id", "polygon", "monotonically_increasing_id() AS polygon_key")
        .selectExpr("id", "polygon_key", "posexplode(polygon) AS (ring_no, ring)")
    )
    rings_df = checkpoint(with_exprs(rings_df, **geometry.bounds("ring")))
    tiling = _Tiling.fit(rings_df, tiles)
    return tiling, _rings_by_tile(_edges_by_tile(rings_df, tiling))


def _edges_by_tile(rings: DataFrame, tiling: _Tiling) -> DataFrame:
    """Assign each edge to the tiles its bounding box intersects.

    An edge that exits a column on the right also emits a null `edge` for the tiles below it.
    """
    endpoints = "sort_array(slice(ring, i, 2))"
    edges_df = rings.selectExpr(
        "id",
        "polygon_key",
        "ring_no",
        f"{tiling.row('min_y')} AS ring_bottom",
        f"explode(transform(sequence(1, size(ring) - 1), i -> {endpoints})) AS ends",
    )
    edges_df = with_exprs(
        edges_df, x1="ends[0].x", y1="ends[0].y", x2="ends[1].x", y2="ends[1].y"
    )
    edges_df = with_exprs(
        edges_df,
        last_column=tiling.column("x2"),
        bottom=tiling.row("least(y1, y2)"),
        top=tiling.row("greatest(y1, y2)"),
    )
    return (
        edges_df.selectExpr(
            "*", f"explode(sequence({tiling.column('x1')}, last_column)) AS tile_x"
        )
        .selectExpr("*", "tile_x < last_column AS leaves")
        .selectExpr(
            "*", "explode(sequence(IF(leaves, ring_bottom, bottom), top)) AS tile_y"
        )
        .selectExpr(
            f"{tiling.key('tile_x', 'tile_y')} AS _tile",
            "id",
            "polygon_key",
            "ring_no",
            "IF(tile_y >= bottom, struct(x1, y1, x2, y2, leaves), NULL) AS edge",
        )
    )


def _rings_by_tile(edges: DataFrame) -> DataFrame:
    """Return one row per tile, with the candidate rings that may contain or touch its points."""
    return (
        edges.repartition("_tile")
        .groupBy("_tile", "id", "polygon_key", "ring_no")
        .agg(
            *exprs(
                "int(count_if(edge IS NULL) % 2) AS crossings",
                "collect_list(edge) AS edges",
            )
        )
        .filter("crossings = 1 OR size(edges) > 0")
        .groupBy("_tile")
        .agg(
            expr(
                "collect_list(struct(id, polygon_key, ring_no, crossings, edges)) AS _rings"
            )
        )
    )
