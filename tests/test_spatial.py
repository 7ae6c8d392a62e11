"""Tests that compare the spatial index and grid operators against exact geometry."""

import math
import random
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest

from quayside.functions import geometry
from quayside.operators import grid
from quayside.operators.spatial import ShapeIndex
from quayside.zones.locate import assign_zones, build_zone_index
from quayside.zones.shapes import with_geometry
from tests import awkward, brute_force
from tests.support import create_df, get_physical_plan, collect_sorted_rows


def classify_point(ring, x, y) -> str:
    """Classify a point as inside, on or outside a ring by ray casting with exact arithmetic."""
    crossings = 0
    for (x1, y1), (x2, y2) in pairwise(ring):
        in_edge_bbox = min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(
            y1, y2
        )
        if in_edge_bbox and (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1):
            return "on"
        crossings += (y1 > y) != (y2 > y) and x < x1 + Fraction(
            (y - y1) * (x2 - x1), y2 - y1
        )
    return "in" if crossings % 2 else "out"


def make_shapes_df(spark, polygons):
    def to_wkt(rings):
        ring_texts = [",".join(f"{x} {y}" for x, y in ring) for ring in rings]
        return f"POLYGON (({'),('.join(ring_texts)}))"

    rows = enumerate(map(to_wkt, polygons))
    return with_geometry(create_df(spark, "location_id long, shape_wkt string", rows))


def check_random_polygons(spark, num_tiles):
    """Check self-intersecting rings and protruding holes at points on and between their vertices."""
    rng = random.Random(num_tiles)

    def make_random_ring():
        vertices = [
            (rng.randrange(0, 25, 2), rng.randrange(0, 25, 2)) for _ in range(7)
        ]
        return [*vertices, vertices[0]]

    polygons = [[make_random_ring() for _ in range(1 + n % 3)] for n in range(12)]
    check_against_exact_geometry(spark, polygons, range(-1, 26), num_tiles)


def check_against_exact_geometry(
    spark, polygons, coordinates, num_tiles=None
) -> ShapeIndex:
    points = [(x, y) for x in coordinates for y in coordinates]
    expected_rows = [
        (x, y, zone_id)
        for x, y in points
        for zone_id, (exterior, *holes) in enumerate(polygons)
        if classify_point(exterior, x, y) == "in"
        and all(classify_point(hole, x, y) == "out" for hole in holes)
    ]
    index = ShapeIndex(make_shapes_df(spark, polygons), "location_id", num_tiles)
    actual_df = index.with_ids(
        create_df(spark, "x double, y double", points), "x", "y", "ids"
    )
    assert (
        collect_sorted_rows(actual_df, "int(x)", "int(y)", "explode(ids)")
        == expected_rows
    )
    return index


@pytest.mark.parametrize("tiles", [1, 150, 20_000])
def test_index_is_exact_at_any_tile_size(spark, tiles):
    check_random_polygons(spark, tiles)


def test_index_is_exact_when_too_large_to_broadcast(spark, at_scale):
    check_random_polygons(spark, 1000)


def test_index_stays_exact_with_small_tiles_despite_outlier_vertices(spark):
    corners = [(x, y) for x in range(0, 40, 4) for y in range(0, 40, 4)]
    polygons = [[[(x, y), (x + 4, y), (x, y + 4), (x, y)]] for x, y in corners]
    polygons.append(
        [[(-9000, -700), (9000, 10), (20, 20), (-300, 9000), (-9000, -700)]]
    )
    coordinates = [-9000, -700, -300, -5, *range(0, 42, 3), 300, 9000]
    index = check_against_exact_geometry(spark, polygons, coordinates)
    assert collect_sorted_rows(index._tiles, "max(size(_rings)) < 8") == [(True,)]


def test_assign_zones_does_not_shuffle(spark):
    zone_index = build_zone_index(
        create_df(spark, "location_id long, shape_wkt string", awkward.SHAPES)
    )
    plan = get_physical_plan(
        assign_zones(create_df(spark, "cab_trips_staged", [{}]), zone_index)
    )
    assert plan.count("BroadcastHashJoin") == 2
    assert "hashpartitioning" not in plan and "NestedLoop" not in plan


def test_clipped_pieces_stay_within_cell_bounds_and_preserve_total_area(spark):
    def make_star_ring(radius):
        angles = [n * math.pi / 9 for n in range(18)]
        radii = [radius * (1 + n % 2) for n in range(18)]
        points = [
            (r * math.cos(a), r * math.sin(a))
            for r, a in zip(radii, angles, strict=True)
        ]
        return [(round(x, 3), round(y, 3)) for x, y in [*points, points[0]]]

    rings = [make_star_ring(10), make_star_ring(2)[::-1]]
    shapes_df = make_shapes_df(spark, [rings])
    pieces = grid.clip_to_grid(shapes_df, ["location_id"], 7).collect()
    cells = {
        cell.segment_id: cell for cell in grid.grid_cells(shapes_df, [], 7).collect()
    }
    expected_coverage = brute_force.compute_cell_coverage(
        [(n > 0, np.array(ring)) for n, ring in enumerate(rings)], 7
    )

    for piece in pieces:
        cell = cells[piece.segment_id]
        assert piece.covered_share == pytest.approx(
            expected_coverage[piece.segment_id - 1], abs=1e-9
        )
        for ring in piece.geometry[0]:
            assert ring[0] == ring[-1]
            assert all(cell.min_x <= x <= cell.max_x for x, _ in ring)
            assert all(cell.min_y - 1e-9 <= y <= cell.max_y + 1e-9 for _, y in ring)
    cell_area = (cells[1].max_x - cells[1].min_x) * (cells[1].max_y - cells[1].min_y)
    [(area,)] = collect_sorted_rows(shapes_df, geometry.area("geometry"))
    assert sum(piece.covered_share for piece in pieces) * cell_area == pytest.approx(
        area
    )


def test_box_grid_expands_box_into_cells_in_sql(spark):
    grid.register_box_grid(spark)
    boxes_df = create_df(spark, "name string, side double", [("a", 25)])
    query = "SELECT name, c.* FROM {boxes}, LATERAL box_grid(0, side, 0, side) AS c"
    cells_df = spark.sql(query, boxes=boxes_df)
    assert "Join" not in get_physical_plan(cells_df)

    cells = cells_df.collect()
    assert len(cells) == 625
    assert cells[25][:6] == ("a", 26, 0, 1, 1, 2)
    assert (
        cells[0].cell_wkt == "POLYGON ((0.0 0.0, 1.0 0.0, 1.0 1.0, 0.0 1.0, 0.0 0.0))"
    )
