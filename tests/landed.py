"""Small CSV inputs for the three ingestion jobs. All data is synthetic, including malformed rows."""

from tests import awkward

DECEMBER_FILE = "yellow_tripdata_2009-12.csv"
JANUARY_FILE = "yellow_tripdata_2009-01.csv"

CAB_LOOKUPS = {
    "trip_urls.txt": awkward.TRIP_URLS,
    "zone_lookup.csv": awkward.ZONE_LOOKUP,
    "zone_shapes.csv": [
        "id;length;polygon;area;name;ignored;borough",
        *(
            f'{zone};1.5;"{wkt}";2.5;Zone {zone};x;B'
            for zone, wkt in awkward.SHAPES[:3]
        ),
        "4;1;POINT (1 1);1;Dot;x;B",
        "5;cut",
    ],
}

RIDE_LOOKUPS = {
    "census_tracts.csv": awkward.TRACTS,
    "community_areas.csv": awkward.AREAS,
}


def make_trip_file(*totals: str) -> list[str]:
    """Return the lines of a trip file with one trip from zone 1 to zone 3 per total."""
    return ["header", *(awkward.make_yellow_line(total=total) for total in totals)]


def make_ride_line(
    trip_id: str, taxi_id: str, company: str = "", fare: str = "$5.00", tract: str = ""
) -> str:
    timestamps = "01/02/2016 12:15:00 AM,01/02/2016 12:30:00 AM"
    return f"{trip_id},{taxi_id},{timestamps},900,1.005,{tract},,1,,{fare},,,,,Cash,{company},,,,,,,surplus"


def make_monthly_files(
    period: int, costs: list[str], chemical_name: str = "Aspirin"
) -> dict[str, list[str]]:
    """Return a month's three input files, with one prescription from practice A1 per cost."""
    return {
        f"T{period}CHEM%20SUBS.CSV": [
            "CHEM SUB,NAME,\r",
            f"0101010A0,{chemical_name}      ,\r",
        ],
        f"T{period}ADDR BNFT.csv": [f"{period},A1    ,Surgery  ,,,,,AB1 2CD  ,\r"],
        f"T{period}PDPI BNFT.csv": [
            " SHA,PCT,PRACTICE",
            *(
                f"Q1 ,P1,A1,0101010A0AAAAAA,Tab   ,0002,1,{cost},0003,{period},"
                for cost in costs
            ),
        ],
    }
