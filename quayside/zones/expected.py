"""Expected results of the zone jobs, as DuckDB SQL over the raw tables."""

from quayside.sources.expected import (
    NUMBER_PATTERN,
    lookup_lines,
    lookup_records_sql,
    cast_money,
)

ZONE_LINES = lookup_lines(
    "zone_lookup.csv", ["zone_id", "borough", "zone_name", "service_zone"], "zone_id"
)

_RING_PATTERN = rf"\( *{NUMBER_PATTERN} +{NUMBER_PATTERN}( *, *{NUMBER_PATTERN} +{NUMBER_PATTERN}){{3,}} *\)"
_POLYGON_PATTERN = rf"\( *{_RING_PATTERN}( *, *{_RING_PATTERN})* *\)"
_SHAPE_PATTERN = rf"(POLYGON *{_POLYGON_PATTERN}|MULTIPOLYGON *\( *{_POLYGON_PATTERN}( *, *{_POLYGON_PATTERN})* *\)) *"

# Defines the CTEs `vertices`, for every well-formed WKT string, and `shapes`, for the valid ones.
_SHAPES_CTES = rf"""
texts AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY shape_wkt) AS text_no, shape_wkt
    FROM (SELECT DISTINCT shape_wkt FROM zone_shapes WHERE regexp_full_match(shape_wkt, '{_SHAPE_PATTERN}'))
),
polygons AS (
    SELECT text_no, generate_subscripts(parts, 1)::INT AS polygon_no, unnest(parts) AS polygon
    FROM (SELECT *, regexp_extract_all(shape_wkt, '\(( *,? *\([^()]*\))+ *\)') AS parts FROM texts)
),
rings AS (
    SELECT text_no, polygon_no, generate_subscripts(parts, 1)::INT AS ring_no, unnest(parts) AS ring
    FROM (SELECT *, regexp_extract_all(polygon, '\(([^()]*)\)', 1) AS parts FROM polygons)
),
vertices AS MATERIALIZED (
    SELECT
        * EXCLUDE (pair),
        string_split(trim(pair), ' ')[1]::DOUBLE AS x,
        string_split(trim(pair), ' ')[-1]::DOUBLE AS y
    FROM (
        SELECT
            text_no, polygon_no, ring_no,
            generate_subscripts(string_split(ring, ','), 1)::INT AS vertex_no,
            unnest(string_split(ring, ',')) AS pair
        FROM rings
    )
),
open_texts AS (
    SELECT text_no FROM vertices
    GROUP BY text_no, polygon_no, ring_no
    HAVING arg_min([x, y], vertex_no) <> arg_max([x, y], vertex_no)
),
shapes AS MATERIALIZED (
    SELECT * FROM texts JOIN (
        SELECT
            text_no,
            max(polygon_no) AS polygon_count,
            count(*) FILTER (ring_no > 1 AND vertex_no = 1)::INT AS hole_count,
            count(*)::INT AS vertex_count,
            min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y
        FROM vertices ANTI JOIN open_texts USING (text_no)
        GROUP BY text_no
    ) USING (text_no)
),
zones AS MATERIALIZED (
    SELECT DISTINCT
        location_id,
        dense_rank() OVER (PARTITION BY location_id ORDER BY text_no)::INT AS shape_no,
        text_no, min_x, max_x, min_y, max_y
    FROM zone_shapes JOIN shapes USING (shape_wkt)
    WHERE location_id IS NOT NULL
)"""


def point_in_polygon_sql(trips_table: str) -> str:
    """Return CTEs defining `contained(x, y, location_id)` for the trip points, using ray casting."""
    return f"""{_SHAPES_CTES},
edges AS MATERIALIZED (
    SELECT
        text_no, polygon_no, ring_no, x AS x1, y AS y1, lead(x) OVER w AS x2, lead(y) OVER w AS y2
    FROM vertices
    WINDOW w AS (PARTITION BY text_no, polygon_no, ring_no ORDER BY vertex_no)
    QUALIFY x2 IS NOT NULL
),
candidates AS MATERIALIZED (
    SELECT x, y, location_id, text_no
    FROM (
        SELECT pickup_longitude AS x, pickup_latitude AS y FROM {trips_table}
        UNION SELECT dropoff_longitude, dropoff_latitude FROM {trips_table}
    ) JOIN zones ON x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y
),
ring_tests AS (
    SELECT
        x, y, location_id, text_no, polygon_no, ring_no,
        count(*) FILTER ((y1 > y) <> (y2 > y) AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1
            AS inside,
        bool_or(
            (x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
            AND x BETWEEN least(x1, x2) AND greatest(x1, x2)
        ) AS touching
    FROM candidates JOIN edges USING (text_no)
    WHERE y BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY ALL
),
in_shapes AS MATERIALIZED (
    SELECT DISTINCT x, y, location_id, text_no
    FROM ring_tests
    GROUP BY x, y, location_id, text_no, polygon_no
    HAVING min(ring_no) = 1 AND bool_and(inside = (ring_no = 1) AND NOT touching)
),
contained AS MATERIALIZED (SELECT DISTINCT x, y, location_id FROM in_shapes)"""


# Defines the CTE `located`: staged trips with their pickup and drop-off zones and the source of each.
LOCATED_TRIPS_CTES = f"""{point_in_polygon_sql("cab_trips_staged")},
lowest AS (SELECT x, y, min(location_id) AS zone FROM contained GROUP BY x, y),
located AS MATERIALIZED (
    SELECT
        t.*,
        coalesce(pickup_locationid, p.zone) AS pickup_location_id,
        CASE WHEN pickup_locationid IS NOT NULL THEN 'source'
            WHEN p.zone IS NOT NULL THEN 'computed' ELSE 'none' END AS pickup_origin,
        coalesce(dropoff_locationid, d.zone) AS dropoff_location_id,
        CASE WHEN dropoff_locationid IS NOT NULL THEN 'source'
            WHEN d.zone IS NOT NULL THEN 'computed' ELSE 'none' END AS dropoff_origin
    FROM cab_trips_staged t
    LEFT JOIN lowest p ON p.x = pickup_longitude AND p.y = pickup_latitude
    LEFT JOIN lowest d ON d.x = dropoff_longitude AND d.y = dropoff_latitude
)"""

ZONE_GEOMETRY_CHECK = f"""
WITH {_SHAPES_CTES}
SELECT location_id, text_no IS NOT NULL AS is_valid, shapes.* EXCLUDE (text_no, shape_wkt)
FROM zone_shapes LEFT JOIN shapes USING (shape_wkt)
"""

ZONE_BOUNDARY_VERTICES = f"""
WITH {_SHAPES_CTES}
SELECT location_id, shape_no, polygon_no, ring_no, vertex_no, x, y
FROM zones JOIN vertices USING (text_no)
UNION ALL
SELECT
    location_id, shape_no, 0, 1, unnest([1, 2, 3, 4, 5]),
    unnest([min_x, max_x, max_x, min_x, min_x]), unnest([min_y, min_y, max_y, max_y, min_y])
FROM zones
"""

ZONE_DIMENSION_BUILD = f"""
WITH {_SHAPES_CTES}
SELECT location_id, l.borough, s.zone_name, service_zone, zone_length, zone_area, shape_wkt
FROM zone_shapes s
JOIN shapes USING (shape_wkt)
JOIN {lookup_records_sql(ZONE_LINES)} l ON l.id = location_id
"""

# Grid cell bounds only. The WKT is excluded because its number formatting can vary.
GRID_CELL_EDGES = f"""
WITH {_SHAPES_CTES}
SELECT
    location_id, shape_no, (n + 1)::INT AS segment_id,
    z.min_x + (z.max_x - z.min_x) / 25 * (n % 25) AS min_x,
    z.min_x + (z.max_x - z.min_x) / 25 * (n % 25 + 1) AS max_x,
    z.min_y + (z.max_y - z.min_y) / 25 * (n // 25) AS min_y,
    z.min_y + (z.max_y - z.min_y) / 25 * (n // 25 + 1) AS max_y
FROM (SELECT *, unnest(range(625)) AS n FROM zones) z
"""

POINT_IN_ZONE_JOIN = f"""
WITH {point_in_polygon_sql("cab_trips_staged")}
SELECT stage_id, 'pickup' AS trip_end, location_id
FROM cab_trips_staged JOIN contained ON x = pickup_longitude AND y = pickup_latitude
UNION ALL
SELECT stage_id, 'dropoff', location_id
FROM cab_trips_staged JOIN contained ON x = dropoff_longitude AND y = dropoff_latitude
"""

TRIP_ZONE_ASSIGN = f"""
WITH {LOCATED_TRIPS_CTES}
SELECT stage_id, pickup_location_id, pickup_origin, dropoff_location_id, dropoff_origin FROM located
"""

ZONE_CELL_DEMAND = f"""
WITH {point_in_polygon_sql("cab_trips_staged")},
points (x, y, is_pickup, amount) AS (
    SELECT pickup_longitude, pickup_latitude, true, total_amount FROM cab_trips_staged
    UNION ALL SELECT dropoff_longitude, dropoff_latitude, false, NULL FROM cab_trips_staged
)
SELECT
    location_id, shape_no,
    (25 * least(floor((y - min_y) / ((max_y - min_y) / 25) + 1e-6), 24)
        + least(floor((x - min_x) / ((max_x - min_x) / 25) + 1e-6), 24) + 1)::INT AS segment_id,
    count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs,
    {cast_money("sum(amount)")} AS amount_total
FROM points JOIN in_shapes USING (x, y) JOIN zones USING (location_id, text_no)
GROUP BY 1, 2, 3
"""
