"""Expected results of the constraint checks, as DuckDB SQL over the raw tables."""

from quayside.prescriptions.expected import (
    LATEST_SUBSTANCES,
    LOADED_FACTS,
    MONTHLY_ADDRESSES,
)
from quayside.rides.expected import AREAS, LOOKUP_TRACTS, STORED_RIDES_CTES
from quayside.sales.expected import COUNTRY_LINES
from quayside.zones.expected import ZONE_LINES

_IS_BLANK_TEMPLATE = "coalesce(trim({}::VARCHAR, ' '), '') = ''"

NOT_NULL_CHECK = "UNION ALL".join(
    f"""
SELECT
    '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows_checked,
    count(*) FILTER ({is_missing.format(column)}) AS violations, violations = 0 AS passed
FROM {table}
"""
    for table, is_missing, columns in [
        ("prescriptions", _IS_BLANK_TEMPLATE, ["sha", "pct", "practice", "bnf_code"]),
        (
            "practice_addresses",
            _IS_BLANK_TEMPLATE,
            ["row_period", "practice", "postcode_full"],
        ),
        ("substances", _IS_BLANK_TEMPLATE, ["chem_sub", "chemical_name"]),
        ("city_rides", "{} IS NULL", ["trip_id", "taxi_id"]),
    ]
    for column in columns
)

FOREIGN_KEY_CHECK = "UNION ALL".join(
    f"""
SELECT '{foreign_key}' AS column_name, c.{foreign_key} AS missing_key, count(*) AS row_count
FROM {child} c ANTI JOIN {parent} p ON p.{parent_key} = c.{foreign_key}
WHERE c.{foreign_key} IS NOT NULL
GROUP BY c.{foreign_key}
"""
    for child, foreign_key, parent, parent_key in [
        ("agent_sales", "sales_agent_id", "sales_agents", "sales_agent_id"),
        (
            "sales_agents",
            "sales_territory_id",
            "sales_territories",
            "sales_territory_id",
        ),
        ("sales_territories", "country_id", COUNTRY_LINES, "id"),
        ("city_rides", "pickup_community_area", AREAS, "id"),
        ("city_rides", "dropoff_community_area", AREAS, "id"),
        ("cab_trips_staged", "pickup_locationid", ZONE_LINES, "id"),
        ("cab_trips_staged", "dropoff_locationid", ZONE_LINES, "id"),
    ]
)

# Tuples of (foreign key, parent table, natural key that corresponds to the surrogate key).
_RIDE_KEYS = [
    ("taxi_sid", "taxis", "taxi_id"),
    ("company_sid", "companies", "company"),
    ("payment_type_sid", "payment_types", "payment_type"),
    *(
        (f"{endpoint}_{geo_level}", f"{geo_level}s", f"{endpoint}_{geo_level}")
        for endpoint in ("pickup", "dropoff")
        for geo_level in ("census_tract", "community_area")
    ),
]
_PRESCRIPTION_KEYS = [
    ("sk_chem_sub", "substances", "chem_sub"),
    ("sk_practice_address", "practice_addresses", "row_period || ' ' || practice"),
]

WAREHOUSE_KEY_AUDIT = f"""
WITH {STORED_RIDES_CTES},
prescribed AS MATERIALIZED ({LOADED_FACTS}),
stored_taxis (id) AS (SELECT DISTINCT taxi_id FROM accepted WHERE taxi_id IS NOT NULL),
stored_companies (id) AS (SELECT DISTINCT company FROM accepted),
stored_payment_types (id) AS (SELECT DISTINCT payment_type FROM accepted),
stored_community_areas AS (SELECT id FROM areas),
stored_census_tracts AS (
    SELECT id FROM {LOOKUP_TRACTS} UNION SELECT -1
    UNION SELECT unnest([pickup_census_tract, dropoff_census_tract]) FROM accepted
),
stored_substances (id) AS (SELECT chem_sub FROM ({LATEST_SUBSTANCES})),
stored_practice_addresses (id) AS (SELECT row_period || ' ' || practice FROM ({MONTHLY_ADDRESSES}))
""" + "UNION ALL".join(
    f"""
SELECT
    '{namespace}.{table}' AS table_name, '{foreign_key}' AS column_name,
    '{namespace}.{parent}' AS parent_table, count(*) AS child_rows,
    count(*) - count(used) AS null_keys,
    count(used) FILTER (used NOT IN (FROM stored_{parent})) AS orphan_rows,
    (SELECT count(*) FROM stored_{parent}) AS parent_rows, 0::BIGINT AS bad_parent_keys,
    (SELECT count(*) FROM stored_{parent}) - count(DISTINCT used) AS unused_parents, true AS passed
FROM (SELECT {natural_key} AS used FROM {fact_cte})
"""
    for namespace, table, fact_cte, foreign_keys in [
        ("rides", "trips", "facts", _RIDE_KEYS),
        ("prescriptions", "prescriptions", "prescribed", _PRESCRIPTION_KEYS),
    ]
    for foreign_key, parent, natural_key in foreign_keys
)
