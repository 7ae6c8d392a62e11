"""CSV formats for the ride export and its two lookup files, and casts for the export's fields."""

from pyspark.sql import DataFrame

from quayside.functions import fields
from quayside.operators.merge import first_per_key
from quayside.sources.csv import CsvFormat, Layout

TIMESTAMP_COLUMNS = ["trip_start_timestamp", "trip_end_timestamp"]
TRACT_COLUMNS = ["pickup_census_tract", "dropoff_census_tract"]
AREA_COLUMNS = ["pickup_community_area", "dropoff_community_area"]
AMOUNT_COLUMNS = ["fare", "tips", "tolls", "extras", "trip_total"]

# Deduplication keeps each trip's first row in this order. Later corrections are ignored.
ARRIVAL_ORDER_COLUMNS = ["export_date", "row_id"]

# Timestamps, tracts and amounts are staged as strings so parse failures can be reported by column.
_EXPORT_TYPES = {
    **dict.fromkeys(["trip_id", "taxi_id", *TIMESTAMP_COLUMNS], fields.TEXT),
    "trip_seconds": fields.integer(9),
    "trip_miles": fields.decimal(18, 4),
    **dict.fromkeys(TRACT_COLUMNS, fields.TEXT),
    **dict.fromkeys(AREA_COLUMNS, fields.digits(18)),
    **dict.fromkeys([*AMOUNT_COLUMNS, "payment_type", "company"], fields.TEXT),
    "pickup_centroid_latitude": fields.decimal(18, 9),
    "pickup_centroid_longitude": fields.decimal(18, 9),
    "pickup_centroid_location": fields.TEXT,
    "dropoff_centroid_latitude": fields.decimal(18, 9),
    "dropoff_centroid_longitude": fields.decimal(18, 9),
    "dropoff_centroid_location": fields.TEXT,
}
EXPORT_CSV = CsvFormat(_EXPORT_TYPES, [Layout(list(_EXPORT_TYPES), allow_surplus=True)])

TRACT_FILE = "census_tracts.csv"
TRACT_CSV = CsvFormat(
    {
        **dict.fromkeys(
            ["the_geom", "statefp10", "countyfp10", "tractce10"], fields.TEXT
        ),
        "geoid10": fields.digits(18),
        **dict.fromkeys(
            ["name10", "namelsad10", "commarea", "commarea_n", "notes"], fields.TEXT
        ),
    },
    required=["geoid10"],
)

AREA_FILE = "community_areas.csv"
AREA_CSV = CsvFormat(
    {
        **dict.fromkeys(
            ["the_geom", "perimeter", "area", "comarea_", "comarea_id"], fields.TEXT
        ),
        "area_numbe": fields.digits(18),
        **dict.fromkeys(
            ["community", "area_num_1", "shape_area", "shape_len"], fields.TEXT
        ),
    },
    required=["area_numbe"],
)

# SQL cast expression for each staged column whose type changes.
CAST_EXPRS = {
    **{name: fields.TWELVE_HOUR_TIME.read(name) for name in TIMESTAMP_COLUMNS},
    "trip_miles": "try_cast(trip_miles AS DECIMAL(9,2))",
    **{name: fields.digits(11).read(name) for name in TRACT_COLUMNS},
    **{name: fields.DOLLARS.read(name) for name in AMOUNT_COLUMNS},
}


def cast_fields(rides: DataFrame) -> DataFrame:
    """Cast timestamps, miles, tracts and amounts to their target types.

    Values that fail to cast become null, and `bad_fields` lists the affected columns.
    """
    typed_rides = rides.selectExpr(
        "*", *(f"{expr} AS _{name}" for name, expr in CAST_EXPRS.items())
    )
    bad_field_exprs = [
        f"IF({name} IS NOT NULL AND _{name} IS NULL, '{name}', NULL)"
        for name in CAST_EXPRS
    ]
    return typed_rides.selectExpr(
        *(
            f"_{name} AS {name}" if name in CAST_EXPRS else name
            for name in rides.columns
        ),
        f"nullif(concat_ws(',', {', '.join(bad_field_exprs)}), '') AS bad_fields",
    )


def get_first_versions(rides: DataFrame, *columns: str) -> DataFrame:
    """Return `trip_id` and the typed `columns` from each trip's first exported row."""
    rides_with_id = rides.filter("trip_id IS NOT NULL").selectExpr(
        "trip_id",
        *ARRIVAL_ORDER_COLUMNS,
        *(f"{CAST_EXPRS.get(name, name)} AS {name}" for name in columns),
    )
    return first_per_key(rides_with_id, ["trip_id"], ARRIVAL_ORDER_COLUMNS).drop(
        *ARRIVAL_ORDER_COLUMNS
    )
