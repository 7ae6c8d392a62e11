"""Expected final results of the streaming queries, as DuckDB SQL over the full raw tables."""

from quayside.cabs.expected import (
    CORRECTION_TOTALS,
    FILE_TOTALS,
    LISTED_FILES,
    LOADED_TRIPS,
)
from quayside.prescriptions.expected import (
    EXCLUDED_ROWS,
    LOADED_FACTS,
    RX_IMPORT_STATUS,
    TOTALS,
)
from quayside.rides.expected import STORED_RIDES_CTES, TAXI_SHIFTS
from quayside.sources.expected import cast_money
from quayside.zones.expected import LOCATED_TRIPS_CTES

_TRIP_AGGREGATES = (
    f"count(*) AS trips, {cast_money('sum(total_amount)')} AS amount_total"
)

STREAM_CAB_FILE_LOAD = f"""
SELECT file_name, pickup_location_id, {_TRIP_AGGREGATES} FROM ({LOADED_TRIPS}) GROUP BY 1, 2
"""

STREAM_ZONE_DEMAND = f"""
WITH {LOCATED_TRIPS_CTES}
SELECT pickup_location_id, date_trunc('hour', pickup_datetime) AS hour_start, {_TRIP_AGGREGATES}
FROM located
WHERE pickup_location_id IS NOT NULL AND pickup_datetime IS NOT NULL
GROUP BY 1, 2
"""

# Merged trips, excluding the company surrogate key.
MERGED_TRIPS = f"""
WITH {STORED_RIDES_CTES} SELECT trip_id, export_date, row_id, company, tips, trip_total FROM facts
"""

STREAM_TAXI_SHIFTS = f"SELECT * EXCLUDE (busy_seconds) FROM ({TAXI_SHIFTS})"

STREAM_PRESCRIPTIONS_LOAD = f"""
SELECT row_period, chem_sub, count(*) AS row_count, {TOTALS} FROM ({LOADED_FACTS}) GROUP BY 1, 2
"""

STREAM_AGENT_ACTIVITY = f"""
SELECT
    a.sales_agent_id, count(s.sales_agent_id) AS number_of_sales, max(sales_date) AS last_sale_date,
    count(*) FILTER (sales_date > DATE '2020-03-01') AS recent_sales,
    {cast_money("sum(software_sales) FILTER (sales_date > DATE '2020-03-01')")} AS recent_software,
    last_sale_date IS NULL OR last_sale_date < DATE '2020-03-01' AS is_idle
FROM sales_agents a LEFT JOIN agent_sales s ON s.sales_agent_id = a.sales_agent_id
GROUP BY a.sales_agent_id
"""

STREAM_CAB_DELIVERIES = f"""
SELECT
    file_name,
    CASE WHEN cab_type IS NULL THEN 'unlisted' WHEN landed IS NULL THEN 'not_landed'
        WHEN passed IS NULL THEN 'no_layout' WHEN passed THEN 'loaded' ELSE 'failed' END AS status,
    (status = 'loaded')::INT AS logged_loads,
    if(status = 'loaded', trips, 0) AS imported_lines,
    if(status IN ('loaded', 'failed'), rejected_lines, 0) AS rejected_lines,
    if(status = 'loaded', data_lines - rejected_lines - trips, 0) AS left_out_lines,
    amount AS amount_total
FROM ({LISTED_FILES})
FULL JOIN (SELECT DISTINCT file_name, true AS landed FROM cab_trip_lines) USING (file_name)
LEFT JOIN ({FILE_TOTALS}) USING (file_name)
"""

STREAM_CAB_VERSIONS = f"""
SELECT
    file_name, version_no,
    CASE WHEN NOT passed THEN 'failed'
        WHEN version_no < max(version_no) FILTER (passed) OVER (PARTITION BY file_name)
        THEN 'replaced' ELSE 'current' END AS status,
    passed::INT AS logged_loads, if(passed, trips, 0) AS imported_lines, rejected_lines,
    if(passed, data_lines - rejected_lines - trips, 0) AS left_out_lines,
    if(status = 'current', trips, 0) AS stored_trips, stored_trips AS unique_ids,
    if(status = 'current', amount, NULL) AS amount_total
FROM (
    SELECT 1 AS version_no, * FROM ({FILE_TOTALS}) UNION ALL SELECT 2, * FROM ({CORRECTION_TOTALS})
) SEMI JOIN ({LISTED_FILES}) USING (file_name)
"""

STREAM_RX_DELIVERIES = f"""
WITH files AS (
    SELECT
        * EXCLUDE (status), list_position(['substances', 'addresses', 'prescriptions'], file_kind)
            AS phase,
        CASE WHEN phase = 3 AND NOT bool_or(phase = 2 AND status <> 'FAILED')
                OVER (PARTITION BY file_period) THEN 'waiting'
            WHEN status = 'FAILED' THEN 'failed' ELSE 'loaded' END AS fate
    FROM ({RX_IMPORT_STATUS})
),
unused AS (
    SELECT phase, file_period, sum(row_count)::BIGINT AS n FROM ({EXCLUDED_ROWS}) GROUP BY ALL
),
costs AS (
    SELECT 3 AS phase, row_period AS file_period, {TOTALS} FROM ({LOADED_FACTS}) GROUP BY row_period
)
SELECT
    file_kind, file_period, fate AS status, (fate = 'loaded')::INT AS logged_loads,
    if(fate = 'loaded', rows_imported - coalesce(n, 0), 0) AS rows_imported,
    if(fate = 'waiting', 0, rows_rejected) AS rows_rejected,
    if(fate = 'loaded', coalesce(n, 0), 0) AS rows_left_out, cost_total
FROM files LEFT JOIN unused USING (phase, file_period) LEFT JOIN costs USING (phase, file_period)
"""
