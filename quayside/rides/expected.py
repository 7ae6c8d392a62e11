"""Expected results of the ride jobs, as DuckDB SQL over the raw tables."""

from quayside.sources.expected import (
    NUMBER_PATTERN,
    cast_if,
    first_records_sql,
    lookup_lines,
    cast_money,
)

_TRACT_COLUMNS = (
    """the_geom statefp10 countyfp10 tractce10 geoid10 name10 namelsad10 commarea
    commarea_n notes""".split()
)
_AREA_COLUMNS = (
    """the_geom perimeter area comarea_ comarea_id area_numbe community area_num_1
    shape_area shape_len""".split()
)
LOOKUP_TRACTS = first_records_sql(
    lookup_lines("census_tracts.csv", _TRACT_COLUMNS, "geoid10")
)
_LOOKUP_AREAS = first_records_sql(
    lookup_lines("community_areas.csv", _AREA_COLUMNS, "area_numbe")
)
AREAS = f"""(
    SELECT id, community FROM {_LOOKUP_AREAS} WHERE id <> -1
    UNION ALL SELECT -1, '** masked for privacy **'
)"""


def _parse_timestamp_sql(column: str) -> str:
    pattern = r"\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M"
    parse_expr = f"try_strptime({column}, '%m/%d/%Y %I:%M:%S %p')"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN {parse_expr} END"


_PARSE_EXPRS = {
    "trip_start_timestamp": _parse_timestamp_sql("r.trip_start_timestamp"),
    "trip_end_timestamp": _parse_timestamp_sql("r.trip_end_timestamp"),
    "trip_miles": "try_cast(round(r.trip_miles, 2) AS DECIMAL(9,2))",
    "pickup_census_tract": cast_if("r.pickup_census_tract", r"-?\d{1,11}", "BIGINT"),
    "dropoff_census_tract": cast_if("r.dropoff_census_tract", r"-?\d{1,11}", "BIGINT"),
    **{
        name: cast_if(f"replace(r.{name}, '$', '')", NUMBER_PATTERN, "DECIMAL(9,2)")
        for name in ("fare", "tips", "tolls", "extras", "trip_total")
    },
}
_BAD_FIELDS_SQL = ", ".join(
    f"if(r.{c} IS NOT NULL AND {v} IS NULL, '{c}', NULL)"
    for c, v in _PARSE_EXPRS.items()
)

# Defines `typed` (all rows, cast to their target types) and `trips` (the first row per trip id).
_TYPED_RIDES_CTE = f"""
typed AS MATERIALIZED (
    SELECT
        * REPLACE ({", ".join(f"{expr} AS {name}" for name, expr in _PARSE_EXPRS.items())}),
        nullif(concat_ws(',', {_BAD_FIELDS_SQL}), '') AS bad_fields,
        r.pickup_census_tract IS NULL AS masked
    FROM city_rides r
),
trips AS (
    SELECT * FROM typed WHERE trip_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY export_date, row_id) = 1
)"""

RIDE_FIELD_PARSE = f"WITH {_TYPED_RIDES_CTE} SELECT row_id, {', '.join(_PARSE_EXPRS)}, bad_fields FROM typed"

# Defines `accepted` (rows that pass validation) and `facts` (rows that a merge inserts).
STORED_RIDES_CTES = f"""{_TYPED_RIDES_CTE},
areas AS MATERIALIZED {AREAS},
accepted AS MATERIALIZED (
    SELECT * FROM (
        SELECT * REPLACE (
            coalesce(pickup_census_tract, -1) AS pickup_census_tract,
            coalesce(dropoff_census_tract, -1) AS dropoff_census_tract,
            coalesce(pickup_community_area, -1) AS pickup_community_area,
            coalesce(dropoff_community_area, -1) AS dropoff_community_area,
            coalesce(company, 'UNKNOWN') AS company,
            coalesce(payment_type, 'UNKNOWN') AS payment_type
        )
        FROM typed
    )
    WHERE length(trip_id) BETWEEN 1 AND 40 AND strlen(trip_id) = length(trip_id)
        AND bad_fields IS NULL
        AND pickup_community_area IN (SELECT id FROM areas)
        AND dropoff_community_area IN (SELECT id FROM areas)
),
facts AS MATERIALIZED (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY export_date, row_id) = 1
)"""

# Fact rows without their surrogate keys.
STORED_TRIPS = f"""
WITH {STORED_RIDES_CTES}
SELECT * EXCLUDE (
    row_id, export_date, pickup_centroid_location, dropoff_centroid_location, bad_fields, masked
)
FROM facts
"""


def _count_new_values_sql(column: str) -> str:
    first_seen_sql = (
        f"SELECT min(export_date) AS first FROM accepted WHERE {column} IS NOT NULL"
    )
    return f"(SELECT count(*) FROM ({first_seen_sql} GROUP BY {column}) WHERE first = e.export_date)"


RIDE_STAR_DELTA_LOAD = f"""
WITH {STORED_RIDES_CTES},
exports AS (
    SELECT t.export_date, count(*) AS total, count(a.row_id) AS good, count(f.row_id) AS inserted
    FROM typed t LEFT JOIN accepted a USING (row_id) LEFT JOIN facts f USING (row_id)
    GROUP BY t.export_date
)
SELECT
    export_date, total AS rows_read, total - good AS rows_rejected, inserted AS trips_inserted,
    good - inserted AS rows_skipped,
    {_count_new_values_sql("taxi_id")} AS new_taxis,
    {_count_new_values_sql("company")} AS new_companies,
    {_count_new_values_sql("payment_type")} AS new_payment_types,
    sum(inserted) OVER (ORDER BY export_date)::BIGINT AS fact_rows
FROM exports e
"""

RIDE_REJECT_CAUSES = f"""
WITH {STORED_RIDES_CTES}
SELECT
    export_date,
    CASE WHEN trip_id IS NULL OR strlen(trip_id) NOT BETWEEN 1 AND least(length(trip_id), 40)
            THEN 'invalid:trip_id'
        WHEN bad_fields IS NOT NULL THEN 'unreadable:' || bad_fields
        WHEN pickup_community_area NOT IN (SELECT id FROM areas)
            THEN 'unlisted:pickup_community_area'
        ELSE 'unlisted:dropoff_community_area' END AS reason,
    count(*) AS row_count, {cast_money("sum(trip_total)")} AS amount_total
FROM typed ANTI JOIN accepted USING (row_id)
GROUP BY 1, 2
"""

RIDE_DIMENSION_KEYS = """
SELECT
    dimension_name, member_value,
    row_number() OVER (PARTITION BY dimension_name ORDER BY min(export_date), member_value)
        AS member_sid,
    min(export_date) AS first_export
FROM (
    SELECT
        export_date,
        unnest(['taxi', 'company', 'payment_type']) AS dimension_name,
        unnest([taxi_id, coalesce(company, 'UNKNOWN'), coalesce(payment_type, 'UNKNOWN')])
            AS member_value
    FROM city_rides
)
WHERE member_value IS NOT NULL
GROUP BY dimension_name, member_value
"""

_NUMERIC_CASTS = {
    name: cast_if(name, r"-?\d{1,9}", "INT")
    for name in ("tractce10", "name10", "commarea")
}

RIDE_TRACT_DIMENSION = f"""
WITH {_TYPED_RIDES_CTE},
members (census_tract_id, tractce10, name10, namelsad10, commarea, notes, origin, precedence) AS (
    SELECT
        id, {_NUMERIC_CASTS["tractce10"]}, {_NUMERIC_CASTS["name10"]}, namelsad10, {_NUMERIC_CASTS["commarea"]},
        notes, 'listed', 2
    FROM {LOOKUP_TRACTS}
    UNION ALL
    SELECT -1, NULL, NULL, '** masked for privacy **', NULL, '** masked for privacy **', 'masked', 1
    UNION ALL
    SELECT
        id, NULL, NULL, id::VARCHAR, NULL, '** not found in census tracts data from 2010 **',
        'inferred', 3
    FROM (SELECT unnest([pickup_census_tract, dropoff_census_tract]) AS id FROM typed)
    WHERE id IS NOT NULL
)
SELECT DISTINCT ON (census_tract_id) * EXCLUDE (precedence) FROM members ORDER BY precedence
"""

RIDE_UNSEEN_TAXIS = """
SELECT export_date, taxi_id, count(*) AS row_count
FROM city_rides r
WHERE taxi_id NOT IN (
    SELECT taxi_id FROM city_rides WHERE export_date < r.export_date AND taxi_id IS NOT NULL
)
GROUP BY export_date, taxi_id
"""

RIDE_KEY_CHECK = """
WITH versions AS (
    SELECT trip_id AS id, count(*) AS version_count
    FROM (SELECT DISTINCT * EXCLUDE (row_id, export_date) FROM city_rides) GROUP BY trip_id
)
SELECT
    trip_id,
    CASE WHEN trip_id IS NULL THEN 'null_key'
        WHEN version_count = 1 THEN 'repeat' ELSE 'conflict' END AS violation,
    count(*) AS row_count, version_count,
    min(export_date) AS first_export, max(export_date) AS last_export
FROM city_rides JOIN versions ON id IS NOT DISTINCT FROM trip_id
GROUP BY trip_id, version_count
HAVING count(*) > 1 OR trip_id IS NULL
"""

RIDE_COMPANY_REVENUE = f"""
WITH {_TYPED_RIDES_CTE}
SELECT *, CASE WHEN revenue IS NOT NULL
    THEN rank() OVER (PARTITION BY ride_month ORDER BY revenue DESC NULLS LAST) END AS revenue_rank
FROM (
    SELECT
        date_trunc('month', trip_start_timestamp)::DATE AS ride_month,
        coalesce(company, 'UNKNOWN') AS company,
        count(*) AS rides, count(DISTINCT taxi_id) AS taxis,
        {cast_money("sum(trip_total)")} AS revenue, {cast_money("sum(tips)")} AS tip_total
    FROM trips WHERE trip_start_timestamp IS NOT NULL
    GROUP BY 1, 2
)
"""

RIDE_AREA_MASKING = f"""
WITH {_TYPED_RIDES_CTE}
SELECT
    a.id AS community_area_id, community AS community_name,
    count(trip_id) AS rides,
    count(*) FILTER (masked) AS masked_rides,
    count(pickup_census_tract) - count(t.id) AS unlisted_rides,
    masked_rides / nullif(rides, 0) AS masked_share
FROM {AREAS} a
LEFT JOIN trips ON coalesce(pickup_community_area, -1) = a.id
LEFT JOIN {LOOKUP_TRACTS} t ON t.id = pickup_census_tract
GROUP BY a.id, community
"""

TAXI_SHIFTS = f"""
WITH {_TYPED_RIDES_CTE},
reached AS (
    SELECT
        taxi_id, row_id, trip_total, trip_start_timestamp AS starts, trip_end_timestamp AS ends,
        max(trip_end_timestamp) OVER (
            PARTITION BY taxi_id ORDER BY trip_start_timestamp, row_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS reach
    FROM trips WHERE taxi_id IS NOT NULL AND trip_end_timestamp >= trip_start_timestamp
),
numbered AS (
    SELECT *, count(*) FILTER (starts >= reach + INTERVAL 2 HOUR)
        OVER (PARTITION BY taxi_id ORDER BY starts, row_id) AS shift_no
    FROM reached
)
SELECT
    taxi_id, min(starts) AS shift_start, max(ends) AS shift_end, count(*) AS rides,
    {cast_money("sum(trip_total)")} AS revenue,
    sum(greatest(datediff('second', greatest(starts, reach), ends), 0))::BIGINT AS busy_seconds
FROM numbered
GROUP BY taxi_id, shift_no
"""

TAXI_COMPANY_HISTORY = f"""
WITH {_TYPED_RIDES_CTE},
changes AS (
    SELECT
        taxi_id, company, row_id, trip_start_timestamp AS starts,
        company IS DISTINCT FROM
            lag(company) OVER (PARTITION BY taxi_id ORDER BY starts, row_id) AS changed
    FROM trips
    WHERE taxi_id IS NOT NULL AND company IS NOT NULL AND trip_start_timestamp IS NOT NULL
),
numbered AS (
    SELECT
        *, count(*) FILTER (changed) OVER (PARTITION BY taxi_id ORDER BY starts, row_id) AS spell_no
    FROM changes
)
SELECT
    taxi_id, spell_no, company, min(starts) AS valid_from,
    lead(min(starts)) OVER (PARTITION BY taxi_id ORDER BY spell_no) AS valid_to, count(*) AS rides
FROM numbered
GROUP BY taxi_id, spell_no, company
"""

# The scored rides, each with its payment type's tip rate in the training period as a baseline.
TIP_BASELINE = f"""
WITH {_TYPED_RIDES_CTE},
usable AS (
    SELECT trip_id, payment_type, tips > 0 AS tipped, trip_start_timestamp >= '2016-06-01' AS later
    FROM trips WHERE tips IS NOT NULL AND trip_start_timestamp IS NOT NULL
)
SELECT trip_id, tipped, coalesce(
    avg(tipped::INT) FILTER (NOT later) OVER (PARTITION BY payment_type),
    avg(tipped::INT) FILTER (NOT later) OVER ()
) AS baseline
FROM usable
QUALIFY later
"""
