import re
from collections import defaultdict

import numpy as np
import pytest

from quayside.zones import expected, queries
from tests import brute_force
from tests.support import assert_same_rows

EXPECTED_SQL = {
    queries.zone_geometry_check: expected.ZONE_GEOMETRY_CHECK,
    queries.zone_boundary_vertices: expected.ZONE_BOUNDARY_VERTICES,
    queries.zone_dimension_build: expected.ZONE_DIMENSION_BUILD,
    queries.point_in_zone_join: expected.POINT_IN_ZONE_JOIN,
    queries.zone_cell_demand: expected.ZONE_CELL_DEMAND,
    queries.trip_zone_assign: expected.TRIP_ZONE_ASSIGN,
}


@pytest.mark.parametrize("job", EXPECTED_SQL)
@pytest.mark.also_on_sample
def test_job_matches_reference_sql(tables, job):
    tables.check(job, EXPECTED_SQL[job])


def test_grid_cells_tile_each_bounding_box(tables):
    cells = tables.check(
        queries.zone_grid_cells, expected.GRID_CELL_EDGES, ["cell_wkt"]
    )
    for *_, west, east, south, north, wkt in cells:
        ring = re.fullmatch(r"POLYGON \(\((.*)\)\)", wkt)[1].replace(",", "").split()
        corners = [west, south, east, south, east, north, west, north, west, south]
        assert list(map(float, ring)) == corners


@pytest.mark.also_on_sample
def test_grid_coverage_matches_integration(tables):
    rings = tables.sql(
        f"""SELECT location_id, shape_no, ring_no, list([x, y] ORDER BY vertex_no)
        FROM ({expected.ZONE_BOUNDARY_VERTICES})
        WHERE polygon_no > 0 AND location_id IN (SELECT id FROM {expected.ZONE_LINES})
        GROUP BY location_id, shape_no, polygon_no, ring_no"""
    )
    rings_by_shape = defaultdict(list)
    for location_id, shape_no, ring_no, points in rings:
        rings_by_shape[location_id, shape_no].append((ring_no > 1, np.array(points)))
    expected_segments = [
        (*shape_key, segment_id, coverage)
        for shape_key, shape_rings in rings_by_shape.items()
        for segment_id, coverage in enumerate(
            brute_force.compute_cell_coverage(shape_rings, 25), 1
        )
        if coverage > 0.000001
    ]
    assert_same_rows(tables.run(queries.zone_grid_build), expected_segments)


@pytest.mark.also_on_sample
def test_hotspot_clusters_converge_with_low_squared_error(tables):
    points = np.array(tables.sql(f"""SELECT pickup_longitude, pickup_latitude
            FROM cab_trips_staged JOIN (
                SELECT min(min_x) AS west, max(max_x) AS east, min(min_y) AS south,
                    max(max_y) AS north
                FROM ({expected.ZONE_GEOMETRY_CHECK})
            ) ON pickup_longitude BETWEEN west AND east
                AND pickup_latitude BETWEEN south AND north"""))
    hotspots = sorted(tables.run(queries.pickup_hotspots))
    brute_force.assert_kmeans_converged(hotspots, points, k=20, tolerance=0.001)
    if hotspots:
        total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
        assert (
            sum(hotspot.squared_error for hotspot in hotspots)
            <= total_sum_of_squares / 10
        )
