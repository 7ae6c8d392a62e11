"""DuckDB reference queries that compute the cab jobs' expected results from the raw tables."""

from quayside.sources.expected import (
    LINE_CONTENT_EXPR,
    NUMBER_PATTERN,
    cast_if,
    split_csv_fields_sql,
    first_records_sql,
    cast_money,
)
from quayside.zones.expected import LOCATED_TRIPS_CTES, ZONE_LINES, point_in_polygon_sql

_TIME_COLUMNS = "pickup_datetime dropoff_datetime"
_TRIP_METRIC_COLUMNS = "passenger_count trip_distance"
_PICKUP_COLUMNS = "pickup_longitude pickup_latitude"
_DROPOFF_COLUMNS = "dropoff_longitude dropoff_latitude"
_ZONE_COLUMNS = "pickup_locationid dropoff_locationid"
_FARE_COLUMNS = "fare_amount extra mta_tax tip_amount tolls_amount"
_AMOUNT_COLUMNS = (
    f"{_FARE_COLUMNS} ehail_fee improvement_surcharge total_amount".split()
)

# The fields of each layout, in file order.
_LAYOUTS = {
    "yellow_v1": f"""vendor_id {_TIME_COLUMNS} {_TRIP_METRIC_COLUMNS} {_PICKUP_COLUMNS} rate_code_id store_and_fwd_flag {_DROPOFF_COLUMNS}
        payment_type {_FARE_COLUMNS} total_amount""",
    "yellow_v2": f"""vendor_id {_TIME_COLUMNS} {_TRIP_METRIC_COLUMNS} {_PICKUP_COLUMNS} rate_code_id store_and_fwd_flag {_DROPOFF_COLUMNS}
        payment_type {_FARE_COLUMNS} improvement_surcharge total_amount""",
    "yellow_v3": f"""vendor_id {_TIME_COLUMNS} {_TRIP_METRIC_COLUMNS} rate_code_id store_and_fwd_flag {_ZONE_COLUMNS}
        payment_type {_FARE_COLUMNS} improvement_surcharge total_amount""",
    "green_v1": f"""vendor_id {_TIME_COLUMNS} store_and_fwd_flag rate_code_id {_PICKUP_COLUMNS} {_DROPOFF_COLUMNS} {_TRIP_METRIC_COLUMNS}
        {_FARE_COLUMNS} ehail_fee total_amount payment_type trip_type""",
    "green_v2": f"""vendor_id {_TIME_COLUMNS} store_and_fwd_flag rate_code_id {_PICKUP_COLUMNS} {_DROPOFF_COLUMNS} {_TRIP_METRIC_COLUMNS}
        {_FARE_COLUMNS} ehail_fee improvement_surcharge total_amount payment_type trip_type""",
    "green_v3": f"""vendor_id {_TIME_COLUMNS} store_and_fwd_flag rate_code_id {_ZONE_COLUMNS} {_TRIP_METRIC_COLUMNS}
        {_FARE_COLUMNS} ehail_fee improvement_surcharge total_amount payment_type trip_type""",
    "fhvhv_v1": f"hvfhs_license_num ignored {_TIME_COLUMNS} {_ZONE_COLUMNS} store_and_fwd_flag",
}

_TIMESTAMP_FORMAT = (r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d", "TIMESTAMP")
_FIELD_FORMATS = {
    "vendor_id": ("(?s).{1,20}", "VARCHAR"),
    "hvfhs_license_num": ("(?s).{1,20}", "VARCHAR"),
    **dict.fromkeys(_TIME_COLUMNS.split(), _TIMESTAMP_FORMAT),
    "passenger_count": (r"-?0*\d{1,10}", "BIGINT"),
    "trip_distance": (NUMBER_PATTERN, "DECIMAL(18,3)"),
    **dict.fromkeys(_PICKUP_COLUMNS.split(), (NUMBER_PATTERN, "DOUBLE")),
    "pickup_locationid": (r"-?0*\d{1,9}", "BIGINT"),
    "rate_code_id": (r"-?0*\d{1,9}", "INT"),
    "store_and_fwd_flag": ("(?s).{1,10}", "VARCHAR"),
    **dict.fromkeys(_DROPOFF_COLUMNS.split(), (NUMBER_PATTERN, "DOUBLE")),
    "dropoff_locationid": (r"-?0*\d{1,9}", "BIGINT"),
    "payment_type": ("(?s).{1,20}", "VARCHAR"),
    **dict.fromkeys(_AMOUNT_COLUMNS, (NUMBER_PATTERN, "DECIMAL(9,2)")),
    "trip_type": (r"-?0*\d{1,9}", "INT"),
}
_POSITION = "list_position(names, '{}')"
_TYPED_COLUMNS = ", ".join(
    f"{cast_if(f'fields[{_POSITION.format(name)}]', *field_format)} AS {name}"
    for name, field_format in _FIELD_FORMATS.items()
)
_INVALID_FIELD_POSITIONS = ", ".join(
    f"if({name} IS NULL AND fields[{position}] IS NOT NULL, {position}, NULL)"
    for name, position in zip(
        _FIELD_FORMATS, map(_POSITION.format, _FIELD_FORMATS), strict=True
    )
)

_FILE_NAME_PATTERN = r"'^([^/_]+)_tripdata_(\d{4}-(0[1-9]|1[0-2]))\.csv$'"
_TYPE_AND_MONTH = f"""nullif(regexp_extract(file_name, {_FILE_NAME_PATTERN}, 1), '') AS cab_type,
    (nullif(regexp_extract(file_name, {_FILE_NAME_PATTERN}, 2), '') || '-01')::DATE AS trip_month"""

CAB_FILE_ROUTING = f"""
SELECT
    file_name, {_TYPE_AND_MONTH},
    CASE cab_type
        WHEN 'yellow' THEN 'yellow_v' || CASE WHEN trip_month < DATE '2015-01-01' THEN 1
            WHEN trip_month <= DATE '2016-06-01' THEN 2 ELSE 3 END
        WHEN 'green' THEN 'green_v' || CASE WHEN trip_month < DATE '2015-01-01' THEN 1
            WHEN trip_month <= DATE '2016-12-01' THEN 2 ELSE 3 END
        WHEN 'fhvhv' THEN 'fhvhv_v1'
    END AS layout,
    data_lines
FROM (
    SELECT file_name, count(*) FILTER (line_no <> 1 AND {LINE_CONTENT_EXPR} <> '') AS data_lines
    FROM cab_trip_lines GROUP BY file_name
)
"""

# Defines `lines` (data lines with their reject reason, if any) and `files` (per-file counts).
_LINES_CTES = f"""
routes AS MATERIALIZED ({CAB_FILE_ROUTING}),
layouts (layout, names) AS (
    VALUES {", ".join(f"('{name}', {fields.split()})" for name, fields in _LAYOUTS.items())}
),
split AS MATERIALIZED (
    SELECT l.*, cab_type AS vendor_type, layout, names, {split_csv_fields_sql(LINE_CONTENT_EXPR)} AS fields
    FROM cab_trip_lines l JOIN routes USING (file_name) JOIN layouts USING (layout)
    WHERE line_no <> 1 AND {LINE_CONTENT_EXPR} <> ''
),
lines AS MATERIALIZED (
    SELECT *, CASE
        WHEN fields IS NULL THEN 'quoting'
        WHEN len(fields) < len(names)
            OR len(fields) > len(names) AND layout IN ('yellow_v1', 'yellow_v2') THEN 'field_count'
        WHEN unreadable IS NOT NULL THEN 'value'
    END AS reason
    FROM (SELECT *, least({_INVALID_FIELD_POSITIONS}) AS unreadable FROM (SELECT *, {_TYPED_COLUMNS} FROM split))
),
files AS MATERIALIZED (
    SELECT r.file_name, data_lines, count(reason) AS rejected_lines
    FROM routes r LEFT JOIN lines USING (file_name)
    WHERE r.layout IS NOT NULL
    GROUP BY ALL
)"""

CAB_LINE_REJECTS = f"""
WITH {_LINES_CTES}
SELECT
    line_id, file_name, line_no, line_text, reason,
    if(reason = 'value', unreadable, NULL)::INT AS field_no
FROM lines WHERE reason IS NOT NULL
"""

CAB_LAYOUT_HARMONIZE = f"""
WITH {_LINES_CTES}
SELECT line_id, file_name, vendor_type, {", ".join(_FIELD_FORMATS)} FROM lines WHERE reason IS NULL
"""

CAB_REJECT_BUDGET = f"""
WITH {_LINES_CTES}
SELECT
    file_name, reject_budget, data_lines, rejected_lines,
    if(rejected_lines > reject_budget, 0, data_lines - rejected_lines) AS imported_lines,
    CASE WHEN rejected_lines = 0 THEN 'OK'
        WHEN rejected_lines <= reject_budget THEN 'WARN' ELSE 'FAILED' END AS status
FROM (SELECT *, unnest([0, 10, 10000]) AS reject_budget FROM files)
"""

CAB_LOAD_AUDIT = f"""
WITH {_LINES_CTES},
good AS (
    SELECT *, data_lines - rejected_lines AS imported FROM files WHERE rejected_lines <= 10000
),
bad AS (SELECT * FROM files WHERE rejected_lines > 10000),
entries (run_id, log_level, file_name, row_count) AS (
    SELECT 1, 'INFO', file_name, imported FROM good
    UNION ALL SELECT 1, 'WARN', file_name, rejected_lines FROM good WHERE rejected_lines > 0
    UNION ALL SELECT unnest([1, 2]), 'ERROR', file_name, rejected_lines FROM bad
    UNION ALL SELECT 1, 'FINISH', NULL, coalesce(sum(imported), 0)::BIGINT FROM good
    UNION ALL SELECT 2, 'FINISH', NULL, 0
)
SELECT
    row_number() OVER (ORDER BY run_id DESC, file_name DESC NULLS FIRST, log_level DESC)
        AS entry_no,
    run_id, if(EXISTS (FROM bad), 'FAILED', 'OK') AS run_status, log_level, file_name, row_count
FROM entries
"""

# The manifest without its file ids, which only need to be unique.
LISTED_FILES = f"""
SELECT DISTINCT ON (cab_type, trip_month)
    cab_type, trip_month, site_url, file_name, NULL::TIMESTAMP AS loaded_timestamp
FROM (
    SELECT
        line_id,
        regexp_extract({LINE_CONTENT_EXPR}, '(?s)^(.*)/', 1) AS site_url,
        regexp_extract({LINE_CONTENT_EXPR}, '/([^/]*)$', 1) AS file_name
    FROM lookup_lines l WHERE l.file_name = 'trip_urls.txt'
), LATERAL (SELECT {_TYPE_AND_MONTH})
WHERE cab_type IS NOT NULL
ORDER BY line_id
"""

_VENDOR = """CASE vendor_id WHEN 'CMT' THEN '1' WHEN 'VTS' THEN '2' WHEN 'DDS' THEN '3'
    ELSE nullif(regexp_extract(vendor_id, '^0*([0-9])$', 1), '') END"""
_PAYMENT = """CASE
    WHEN regexp_matches(payment_type, '^1$|[cC][rR]') THEN 'credit'
    WHEN regexp_matches(payment_type, '^2$|[cC][aAsS]') THEN 'cash'
    WHEN regexp_matches(payment_type, '^3$|[nN][oO]') THEN 'no charge'
    WHEN regexp_matches(payment_type, '^4$|[dD][iI][sS]') THEN 'dispute' END"""
_CAB_TYPE = "list_position(['yellow', 'green', 'fhvhv'], vendor_type)"
_LICENSES = "['HV0002', 'HV0003', 'HV0004', 'HV0005']"
_LICENSE = f"list_position({_LICENSES}, hvfhs_license_num)"

CAB_CODE_NORMALIZE = f"""
SELECT
    stage_id, {_CAB_TYPE} AS cab_type_id, {_LICENSE} AS hvfhs_license_num_id,
    {_VENDOR} AS vendorid, {_PAYMENT} AS payment_type,
    vendor_id IS NOT NULL AND vendorid IS NULL AS vendor_invalid
FROM cab_trips_staged
"""

_DOMAIN_VIOLATIONS = f"""[misfit FOR misfit IN [
    ['vendor_id', if(vendor_id IS NOT NULL AND {_VENDOR} IS NULL, 'code', NULL)],
    ['store_and_fwd_flag', CASE WHEN length(store_and_fwd_flag) > 1 THEN 'length'
        WHEN strlen(store_and_fwd_flag) > 1 THEN 'charset' END],
    ['rate_code_id', if(rate_code_id NOT BETWEEN -999 AND 999, 'precision', NULL)],
    ['pickup_locationid', if(pickup_locationid NOT BETWEEN -999 AND 999, 'precision', NULL)],
    ['dropoff_locationid', if(dropoff_locationid NOT BETWEEN -999 AND 999, 'precision', NULL)],
    ['trip_distance', if(abs(trip_distance) >= 1000000000, 'precision', NULL)]
] IF misfit[2] IS NOT NULL]"""

CAB_DOMAIN_CHECK = f"""
SELECT stage_id, found[1] AS column_name, found[2] AS violation
FROM (SELECT stage_id, unnest({_DOMAIN_VIOLATIONS}) AS found FROM cab_trips_staged)
"""

CAB_REJECT_CAUSES = f"""
WITH {_LINES_CTES}
SELECT
    file_name, coalesce(reason, 'domain') AS reason,
    CASE WHEN reason = 'value' THEN names[unreadable] WHEN reason IS NULL THEN misfits[1][1] END
        AS column_name,
    count(*) AS lines, min(line_no) AS first_line_no
FROM (SELECT *, {_DOMAIN_VIOLATIONS} AS misfits FROM lines)
WHERE reason IS NOT NULL OR len(misfits) > 0
GROUP BY 1, 2, 3
"""


def _zone_backfill_ctes(trips_table: str, zone_filter: str = "true") -> str:
    """Return CTEs defining `filled`: `trips_table` with both zone ids set or both null."""
    return f"""{point_in_polygon_sql(trips_table)},
lowest AS (SELECT x, y, min(location_id) AS zone FROM contained WHERE {zone_filter} GROUP BY x, y),
filled AS (
    SELECT
        t.*,
        pickup_locationid IS NULL OR dropoff_locationid IS NULL AS backfilled,
        CASE WHEN NOT backfilled THEN pickup_locationid
            WHEN d.zone IS NOT NULL THEN p.zone END AS pickup_location_id,
        CASE WHEN NOT backfilled THEN dropoff_locationid
            WHEN p.zone IS NOT NULL THEN d.zone END AS dropoff_location_id
    FROM {trips_table} t
    LEFT JOIN lowest p ON p.x = pickup_longitude AND p.y = pickup_latitude
    LEFT JOIN lowest d ON d.x = dropoff_longitude AND d.y = dropoff_latitude
)"""


TRIP_ZONE_BACKFILL = f"""
WITH {_zone_backfill_ctes("cab_trips_staged")}
SELECT stage_id, pickup_location_id, dropoff_location_id, backfilled FROM filled
"""

# The old zone assignments are computed using only the shapes with a non-null borough.
ZONE_CHANGE_RELOCATE = f"""
WITH earlier AS MATERIALIZED (
    WITH old_shapes AS (FROM zone_shapes WHERE borough IS NOT NULL),
    {_zone_backfill_ctes("cab_trips_staged").replace("zone_shapes", "old_shapes")}
    SELECT stage_id, pickup_location_id, dropoff_location_id FROM filled
),
later AS MATERIALIZED (
    WITH {_zone_backfill_ctes("cab_trips_staged", f"location_id IN (SELECT id FROM {ZONE_LINES})")}
    SELECT stage_id, pickup_location_id, dropoff_location_id FROM filled
)
SELECT
    stage_id, o.pickup_location_id AS old_pickup_location_id,
    o.dropoff_location_id AS old_dropoff_location_id, n.pickup_location_id, n.dropoff_location_id,
    o.pickup_location_id IS DISTINCT FROM n.pickup_location_id
        OR o.dropoff_location_id IS DISTINCT FROM n.dropoff_location_id AS changed
FROM earlier o JOIN later n USING (stage_id)
"""

_LOADED_CTES = f"""{_LINES_CTES},
listed AS MATERIALIZED ({LISTED_FILES}),
loaded AS (SELECT file_name FROM files JOIN listed USING (file_name) WHERE rejected_lines <= 10000),
fitting AS MATERIALIZED (
    SELECT * FROM lines JOIN loaded USING (file_name) WHERE reason IS NULL AND len({_DOMAIN_VIOLATIONS}) = 0
),
{_zone_backfill_ctes("fitting", f"location_id IN (SELECT id FROM {ZONE_LINES})")}"""

# The trip table without its trip and file ids.
LOADED_TRIPS = f"""
WITH {_LOADED_CTES}
SELECT
    line_id, file_name, {_CAB_TYPE} AS cab_type_id, {_VENDOR} AS vendorid,
    {_LICENSE} AS hvfhs_license_num_id,
    pickup_datetime::DATE AS pickup_date, dropoff_datetime::DATE AS dropoff_date,
    pickup_datetime, dropoff_datetime, store_and_fwd_flag, rate_code_id,
    pickup_longitude, pickup_latitude, pickup_location_id,
    dropoff_longitude, dropoff_latitude, dropoff_location_id,
    passenger_count, trip_distance::DECIMAL(12,3) AS trip_distance, {", ".join(_AMOUNT_COLUMNS)},
    {_PAYMENT} AS payment_type, trip_type::VARCHAR AS trip_type
FROM filled
"""

CAB_TRIPS_LOAD_RESUME = f"""
WITH {_LOADED_CTES},
stored AS (SELECT file_name, count(*) AS n, sum(total_amount) AS amount FROM filled GROUP BY ALL)
SELECT
    file_name,
    if(loaded.file_name IS NULL, 'pending', 'loaded') AS status,
    status = 'loaded' AND trip_month <= DATE '2009-12-01' AS loaded_in_first_run,
    coalesce(n, 0) AS trips,
    {cast_money("amount")} AS total_amount
FROM listed LEFT JOIN loaded USING (file_name) LEFT JOIN stored USING (file_name)
"""

CAB_WAREHOUSE_SETUP = f"""
WITH members AS (
    SELECT lookup_name, generate_subscripts(labels, 1)::INT AS member_id, unnest(labels) AS label
    FROM (VALUES
        ('cab_type', ['yellow', 'green', 'fhvhv']),
        ('vendor', ['CMT', 'VTS', 'DDS']),
        ('trip_type', ['Street-hail', 'Dispatch']),
        ('rate_code', ['Standard rate', 'JFK', 'Newark', 'Nassau or Westchester',
            'Negotiated fare', 'Group ride']),
        ('license', {_LICENSES})
    ) AS lookups (lookup_name, labels)
)
SELECT members.*, count(stage_id) AS staged_trips
FROM members LEFT JOIN cab_trips_staged ON CASE lookup_name
    WHEN 'cab_type' THEN vendor_type = label
    WHEN 'vendor' THEN vendor_id IN (label, member_id::VARCHAR)
    WHEN 'trip_type' THEN trip_type = member_id
    WHEN 'rate_code' THEN rate_code_id = member_id
    ELSE hvfhs_license_num = label END
GROUP BY ALL
"""

CAB_TRIP_NUMBERING = """
SELECT
    stage_id, if(file_month < DATE '2019-01-01', 1, 2) AS load_no,
    row_number() OVER (ORDER BY load_no, file_id, pickup_datetime NULLS LAST, stage_id) AS trip_id
FROM cab_trips_staged
"""

CAB_FILE_QUALITY = f"""
WITH versions AS (
    SELECT file_id, count(*) AS n
    FROM (SELECT DISTINCT * EXCLUDE (stage_id) FROM cab_trips_staged) GROUP BY file_id
)
SELECT
    file_id, count(*) AS trips, count(*) - n AS repeated_trips,
    count(*) FILTER (datediff('month', file_month, pickup_datetime) < 0) AS late_trips,
    count(*) FILTER (datediff('month', file_month, pickup_datetime) > 0) AS future_trips,
    count(*) FILTER (dropoff_datetime < pickup_datetime) AS reversed_trips,
    count(*) FILTER (pickup_longitude = 0 AND pickup_latitude = 0
        OR dropoff_longitude = 0 AND dropoff_latitude = 0) AS zero_point_trips,
    count(*) FILTER (total_amount < 0) AS negative_trips,
    count(*) FILTER (total_amount <> list_sum([0, {", ".join(_AMOUNT_COLUMNS[:-1])}])) AS unbalanced_trips
FROM cab_trips_staged JOIN versions USING (file_id)
GROUP BY file_id, n
"""

CAB_MONTHLY_SUMMARY = f"""
SELECT
    date_trunc('month', pickup_datetime)::DATE AS pickup_month, vendor_type,
    {_PAYMENT} AS payment_type,
    count(*) AS trips, sum(passenger_count)::BIGINT AS passengers,
    {cast_money("sum(fare_amount)")} AS fare_total,
    {cast_money("sum(tip_amount)")} AS tip_total,
    {cast_money("sum(total_amount)")} AS amount_total,
    tip_total::DOUBLE / nullif(fare_total, 0) AS tip_rate
FROM cab_trips_staged
GROUP BY 1, 2, 3
"""

CAB_OPERATOR_SHARE = f"""
SELECT
    pickup_datetime::DATE AS pickup_date, operator_code,
    count(*) FILTER (operator_code = CASE
        WHEN vendor_type IN ('yellow', 'green') THEN vendor_type
        WHEN vendor_type = 'fhvhv' AND {_LICENSE} > 0 THEN hvfhs_license_num
        ELSE 'other' END) AS trips,
    trips / count(*) AS market_share
FROM (
    SELECT *, unnest(['yellow', 'green', 'other'] || {_LICENSES}) AS operator_code
    FROM cab_trips_staged WHERE pickup_datetime IS NOT NULL
)
GROUP BY 1, 2
"""

CAB_BOROUGH_FLOWS = f"""
WITH {LOCATED_TRIPS_CTES}, boroughs AS MATERIALIZED {first_records_sql(ZONE_LINES)}
SELECT *, trips / sum(trips) OVER (PARTITION BY vendor_type, pickup_borough) AS pickup_share
FROM (
    SELECT
        vendor_type,
        coalesce(p.borough, 'Unknown') AS pickup_borough,
        coalesce(d.borough, 'Unknown') AS dropoff_borough,
        count(*) AS trips, {cast_money("sum(total_amount)")} AS amount_total
    FROM located
    LEFT JOIN boroughs p ON p.id = pickup_location_id
    LEFT JOIN boroughs d ON d.id = dropoff_location_id
    GROUP BY 1, 2, 3
)
"""

# Trips with both a pickup and a drop-off zone. The duration is null unless it is positive.
ZONE_PAIR_TRIPS = f"""
WITH {LOCATED_TRIPS_CTES}
SELECT
    pickup_location_id, dropoff_location_id,
    nullif(greatest((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) // 1000000, 0), 0)
        AS seconds
FROM located
WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
"""

CAB_TOP_DESTINATIONS = f"""
SELECT
    pickup_location_id,
    row_number() OVER (PARTITION BY pickup_location_id ORDER BY count(*) DESC, dropoff_location_id)
        ::INT AS rank_no,
    dropoff_location_id, count(*) AS trips, median(seconds)::DOUBLE AS median_seconds
FROM ({ZONE_PAIR_TRIPS})
GROUP BY pickup_location_id, dropoff_location_id
QUALIFY rank_no <= 3
"""

# Expected load totals for each landed file with a known layout.
FILE_TOTALS = f"""
WITH {_LOADED_CTES}
SELECT
    file_name, data_lines, rejected_lines, rejected_lines <= 10000 AS passed,
    count(line_id) AS trips, count(pickup_location_id) AS located,
    {cast_money("sum(total_amount)")} AS amount
FROM files LEFT JOIN filled USING (file_name)
GROUP BY file_name, data_lines, rejected_lines
"""

CORRECTION_TOTALS = FILE_TOTALS.replace("cab_trip_lines", "cab_trip_corrections")

CAB_FILE_RELOAD = f"""
SELECT
    file_name, file_name IN (SELECT file_name FROM cab_trip_corrections) AS requeued,
    if(coalesce(b.passed, a.passed), 'loaded', 'pending') AS status,
    coalesce(a.trips, 0) AS trips_before,
    coalesce(if(b.passed, b.trips, a.trips), 0) AS trips_after,
    coalesce(a.rejected_lines, 0) AS rejects_before,
    coalesce(b.rejected_lines, a.rejected_lines, 0) AS rejects_after,
    coalesce(if(b.passed, b.located, a.located), 0) AS located_after,
    if(b.passed, b.amount, a.amount) AS amount_after
FROM ({LISTED_FILES})
LEFT JOIN ({FILE_TOTALS}) a USING (file_name)
LEFT JOIN ({CORRECTION_TOTALS}) b USING (file_name)
"""
