"""Raw warehouse inputs, each stored as a Parquet table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quayside.sources.lines import LINE_COLUMNS, LineTable
from quayside.sources.tables import to_ddl

SCHEMAS = {
    "cab_trip_lines": to_ddl(LINE_COLUMNS),
    "cab_trip_corrections": to_ddl(LINE_COLUMNS),
    "lookup_lines": to_ddl(LINE_COLUMNS),
    "rx_file_lines": """
        line_id bigint, landed_on date, file_name string, line_no bigint, line_text string""",
    "cab_trips_staged": """
        stage_id bigint, file_id bigint, file_month date, vendor_type string, vendor_id string,
        hvfhs_license_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz,
        passenger_count bigint, trip_distance decimal(18,3), pickup_longitude double,
        pickup_latitude double, pickup_locationid bigint, rate_code_id int,
        store_and_fwd_flag string, dropoff_longitude double, dropoff_latitude double,
        dropoff_locationid bigint, payment_type string, fare_amount decimal(9,2),
        extra decimal(9,2), mta_tax decimal(9,2), tip_amount decimal(9,2),
        tolls_amount decimal(9,2), ehail_fee decimal(9,2), improvement_surcharge decimal(9,2),
        total_amount decimal(9,2), trip_type int""",
    "zone_shapes": """
        location_id bigint, zone_length double, shape_wkt string, zone_area double,
        zone_name string, borough string""",
    "city_rides": """
        row_id bigint, export_date date, trip_id string, taxi_id string,
        trip_start_timestamp string, trip_end_timestamp string, trip_seconds int,
        trip_miles decimal(18,4), pickup_census_tract string, dropoff_census_tract string,
        pickup_community_area bigint, dropoff_community_area bigint, fare string, tips string,
        tolls string, extras string, trip_total string, payment_type string, company string,
        pickup_centroid_latitude decimal(18,9), pickup_centroid_longitude decimal(18,9),
        pickup_centroid_location string, dropoff_centroid_latitude decimal(18,9),
        dropoff_centroid_longitude decimal(18,9), dropoff_centroid_location string""",
    "prescriptions": """
        file_period int, sha string, pct string, practice string, bnf_code string, bnf_name string,
        item_count int, nic decimal(10,2), act_cost decimal(10,2), quantity int, row_period int""",
    "practice_addresses": """
        row_id bigint, file_period int, row_period int, practice string, practice_name string,
        address_part1 string, address_part2 string, address_part3 string, address_part4 string,
        postcode_full string""",
    "substances": "row_id bigint, file_period int, chem_sub string, chemical_name string",
    "portal_pages": "page_id bigint, page_url string, fetched_at timestamp_ntz, html string",
    "agent_sales": """
        sales_agent_id bigint, sales_date date, software_sales decimal(10,2),
        services_sales decimal(10,2), sales_commission_percent int""",
    "sales_agents": "sales_agent_id bigint, sales_agent_name string, sales_territory_id bigint",
    "sales_territories": """
        sales_territory_id bigint, sales_territory_name string, country_id bigint""",
}


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_lookup_file(spark: SparkSession, data_dir: str, file_name: str) -> DataFrame:
    """Read the lines of one of the small lookup files stored in `lookup_lines`."""
    return LineTable(read_raw(spark, data_dir, "lookup_lines")).file(file_name)
