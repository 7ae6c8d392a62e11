"""Small raw tables covering edge cases. All data is synthetic, including the malformed rows."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import make_line_rows

SHAPES = [
    (1, "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 1 3, 3 3, 3 1, 1 1))"),
    (2, "POLYGON((1.5 1.5,2.5 1.5,2.5 2.5,1.5 2.5,1.50 1.5))"),
    (3, "POLYGON ((3.5 0, 8 0, 8 1, 5 1, 5 3, 8 3, 8 4, 3.5 4, 3.5 0))"),
    (4, "MULTIPOLYGON (((0 5, 2 5, 0 7, 0 5)) , ( (3 5, 4 6, 3 7, 2 6, 2 6, 3 5) ))"),
    (5, "POLYGON ((5 5, 5 6, 6 6, 6 5, 5 5))"),
    (5, "POLYGON ((5 5, 5 6, 6 6, 6 5, 5 5))"),
    (5, "POLYGON ((5.5 5.5, 8 5.5, 8 8, 5.5 5.5))"),
    (6, "POLYGON ((-1 -1, -.5 -1, -.5 8, -1 8, -1 -1))"),
    (7, "POLYGON ((0 8, 4 8, 2 8, 0 8))"),
    (None, "POLYGON ((0 0, 8 0, 8 8, 0 0))"),
    (8, "POLYGON ((0 0, 8 0, 8 8, 0 8))"),
    (8, "POLYGON ((0 0, 8 0, 0 0))"),
    (8, "polygon ((0 0, 8 0, 8 8, 0 0))"),
    (8, "POLYGON ((0 0, 8e0 0, 8 8, 0 0))"),
    (8, "POLYGON ((0 0, 8 0, 8 8, 0 0)"),
    (8, "POLYGON ((0 0, 8 0, 8 8, 0 0))\n"),
    (8, "LINESTRING (0 0, 1 1)"),
    (9, None),
]

ZONE_LOOKUP = [
    '"location_id","borough","zone_name","service_zone"\r',
    '1,"North","Ring, the","Inner"\r',
    "1,Other,Ring again,\r",
    '2,,"The ""Island""",N/A',
    "3,South,Hook,Outer",
    "4,Unknown,Twins,Outer",
    "5,South,Pair,Outer",
    "7,North,Line,Outer",
    "8,North,Broken,Outer",
    "",
    "6,North,cut",
    ",North,No id,Outer",
]

SITE = "https://files.example/trip+data"
TRIP_URLS = [
    f"{SITE}/yellow_tripdata_2009-12.csv\r",
    "https://mirror.example/a_b/yellow_tripdata_2009-12.csv",
    *(
        f"{SITE}/yellow_tripdata_{month}.csv"
        for month in ("2009-01", "2015-01", "2016-07")
    ),
    *(
        f"{SITE}/green_tripdata_{month}.csv"
        for month in ("2014-12", "2016-12", "2017-01")
    ),
    *(f"{SITE}/fhvhv_tripdata_2019-{month}.csv" for month in ("02", "03", "04", "05")),
    "/fhv_tripdata_2019-01.csv",
    "green_tripdata_2018-01.csv",
    f"{SITE}/green_tripdata_2018-13.csv",
    f"{SITE}/green_tripdata_2018-02.csv ",
    f"{SITE}/green_cab_tripdata_2018-02.csv",
    "",
]

TRACTS = [
    "the_geom,statefp10,countyfp10,tractce10,geoid10,name10,namelsad10,commarea,commarea_n,notes",
    '"POLYGON ((0 0, 1 1))",1,2,010100,101,101,Tract 101,1,1,',
    ",1,2,010100,101,101,Tract 101 again,1,1,",
    ',1,2,1234567890,102,10.2,"Tract ""102""",x,1,"half, water"',
    ",1,2,1,-1,1,Not the masked one,1,1,",
    ",1,2,1,103,1,cut",
]

AREAS = [
    "the_geom,perimeter,area,comarea_,comarea_id,area_numbe,community,area_num_1,shape_area,len",
    ",0,0,0,0,1,HARBOUR,1,1,1",
    ",0,0,0,0,1,HARBOUR AGAIN,1,1,1",
    ",0,0,0,0,2,,2,1,1",
    ",0,0,0,0,3,NO RIDES,3,1,1",
    ",0,0,0,0,-1,NOT THE MASKED ONE,3,1,1",
    ',0,0,0,0,4,"OPEN QUOTE,4,1,1',
]

COUNTRIES = [
    "1,'Land, Upper','It''s a song',NA,none,,'',Größe\r",
    "2,Twin,a,b,c,d,e,f",
    "3,Twin,a,b,c,d,e,f",
    "3,Twin,a,b,c,d,e,f",
    "\r",
    '4,,say "hi",b,c,d,e,f',
    *(f"{n},Country {n},a,b,c,d,e,f" for n in range(5, 16)),
]

TRIP_TIMESTAMPS = "2016-03-13 02:30:00,2016-03-13 03:10:00"


def make_yellow_line(
    pickup: str = "0.5,0.5", dropoff: str = "6,0.5", total: str = "9.5"
) -> str:
    """Build a valid CSV line in the oldest yellow cab layout."""
    return f"CMT,{TRIP_TIMESTAMPS},1,2.0005,{pickup},1,N,{dropoff},CRD,8,.5,0.505,-0.005,,{total}\r"


def generate_trip_files(rng: random.Random) -> dict[str, list[str]]:
    valid_lines = {
        "yellow_tripdata_2009-12.csv": make_yellow_line().strip(),
        "yellow_tripdata_2015-01.csv": f"2,{TRIP_TIMESTAMPS},1,2,2,2,1,N,3.75,2,Cash,8,0,0,0,0,.3,8.3",
        "yellow_tripdata_2016-07.csv": f"1,{TRIP_TIMESTAMPS},1,2,1,N,3,264,2,8,0,0,0,0,.3,8.3",
        "green_tripdata_2014-12.csv": f"VTS,{TRIP_TIMESTAMPS},N,1,3,6,0.5,5.5,1,2,8,0,0,0,0,,8,NOC,1",
        "green_tripdata_2016-12.csv": f"2,{TRIP_TIMESTAMPS},Y,5,-.75,2,2,2,1,2,8,0,0,0,0,,.3,8.3,4,2",
        "green_tripdata_2017-01.csv": f"2,{TRIP_TIMESTAMPS},N,1,1,2,1,2,8,0,0,0,0,,.3,8.3,1,1",
        "fhvhv_tripdata_2019-02.csv": f"HV0003,B1,{TRIP_TIMESTAMPS},4,5,",
        "yellow_tripdata_2010-01.csv": make_yellow_line().strip(),
    }
    edge_cases = [
        *[
            "",
            '""',
            '"1"',
            '"a,""b"',
            'a"b',
            '"open',
            '"x"y',
            " 1",
            "1 ",
            "+1",
            "1.",
            "1e3",
            "-",
        ],
        *[
            "-0",
            "0007",
            "1000",
            "999999999",
            "1000000000",
            "10000000000",
            "9999999.995",
            "é",
            "١",
        ],
        *[
            "x" * 11,
            "y" * 21,
            "2015-02-29 00:00:00",
            "2016-01-01 24:00:00",
            "2016-1-1 0:0:0",
        ],
        *["2016-01-01 00:00:60", "1500-01-01 00:00:00", "1,2", "NaN", "1\r"],
    ]
    files = {}
    for name, line in valid_lines.items():
        fields = line.split(",")
        mutated_lines = [
            ",".join([*fields[:n], edge_case, *fields[n + 1 :]])
            for n in range(len(fields))
            for edge_case in rng.sample(edge_cases, 12)
        ]
        truncated_line = ",".join(fields[:-1])
        files[name] = [
            "a,b",
            line,
            line,
            "",
            "\r",
            " ",
            "a,b",
            truncated_line,
            f'{line},,"x"',
            *mutated_lines,
        ]

    ride_hail_line = valid_lines["fhvhv_tripdata_2019-02.csv"]
    files["fhvhv_tripdata_2019-03.csv"] = ["header", ride_hail_line, *["cut"] * 10_000]
    files["fhvhv_tripdata_2019-04.csv"] = ["header", ride_hail_line, *["cut"] * 10_001]
    files["yellow_tripdata_2009-01.csv"] = ["only a header"]
    for name in [
        "fhv_tripdata_2019-01.csv",
        "Green_tripdata_2017-01.csv",
        "notes 100%.txt",
    ]:
        files[name] = ["header", ride_hail_line]
    files["green_tripdata_2018-13.csv"] = ["header", ride_hail_line]
    return files


_RIDE_HAIL_LINE = f"HV0005,B2,{TRIP_TIMESTAMPS},1,2,"
CORRECTIONS = {
    "yellow_tripdata_2009-01.csv": [
        "header",
        make_yellow_line(),
        "cut",
        make_yellow_line(dropoff="9,9"),
    ],
    "yellow_tripdata_2009-12.csv": ["only a header"],
    "fhvhv_tripdata_2019-03.csv": [
        "header",
        _RIDE_HAIL_LINE,
        _RIDE_HAIL_LINE,
        *["cut"] * 10_001,
    ],
    "fhvhv_tripdata_2019-04.csv": [
        "header",
        _RIDE_HAIL_LINE,
        f"{_RIDE_HAIL_LINE}too long",
    ],
    "fhvhv_tripdata_2019-05.csv": ["header", _RIDE_HAIL_LINE],
    "yellow_tripdata_2010-01.csv": ["header", make_yellow_line()],
    "fhv_tripdata_2019-01.csv": ["header", _RIDE_HAIL_LINE],
}


def _generate_amount(rng: random.Random, *edge_cases: str | None) -> Decimal | None:
    text = rng.choice([*edge_cases, *(f"{rng.uniform(1, 60):.2f}" for _ in range(12))])
    return None if text is None else Decimal(text)


def _generate_staged_trips(rng: random.Random) -> list[dict]:
    def generate_coordinate() -> float | None:
        grid_values = [rng.randrange(-5, 34) / 4 for _ in range(40)]
        return rng.choice([None, math.nan, math.inf, -1e300, 0.0, *grid_values])

    def generate_trip() -> dict:
        file_id = rng.randrange(4)
        month = [
            date(2016, 3, 1),
            date(2018, 12, 1),
            date(2019, 1, 1),
            date(2019, 8, 1),
        ][file_id]
        day = rng.choice([month, month, date(2016, 3, 13), date(2099, 1, 31)])
        start = datetime(day.year, day.month, day.day) + timedelta(
            minutes=rng.randrange(300)
        )
        seconds = rng.choice([-60, 0, 0.5, 21_600, 21_600.5, *range(300, 2400, 200)])
        miles = _generate_amount(rng, None, "0", "200", "1000000000", "-1000000000")
        fare = _generate_amount(
            rng, None, "-3", "9999999.99", *[f"{3 + (miles or 0) % 100 * 2}"] * 60
        )
        zones = [None] * 12 + [1, 2, 3, 264, 999, 1000, -(2**63)]
        return {
            "file_id": file_id,
            "file_month": month,
            "vendor_type": rng.choice(["yellow", "green", "fhvhv", "fhvhv", "Yellow"]),
            "vendor_id": rng.choice(
                [None, "", "CMT", "cmt", "DDS", "1", "007", "10", "2\n"]
            ),
            "hvfhs_license_num": rng.choice(
                [None, "HV0002", "HV0005", "hv0003", "HV0009"]
            ),
            "pickup_datetime": rng.choice([None, *[start] * 20]),
            "dropoff_datetime": rng.choice(
                [None, *[start + timedelta(seconds=seconds)] * 20]
            ),
            "passenger_count": rng.choice([None, 1, 9_999_999_999]),
            "trip_distance": miles,
            "pickup_longitude": generate_coordinate(),
            "pickup_latitude": generate_coordinate(),
            "pickup_locationid": rng.choice(zones),
            "rate_code_id": rng.choice([None, 1, 1, 1, 2, 6, 999, -1000, -(2**31)]),
            "store_and_fwd_flag": rng.choice(
                [None, "", "N", " ", "é", "😀", "NO", "éé"]
            ),
            "dropoff_longitude": generate_coordinate(),
            "dropoff_latitude": generate_coordinate(),
            "dropoff_locationid": rng.choice(zones),
            "payment_type": rng.choice(
                [
                    None,
                    "1",
                    "1 ",
                    "4",
                    "5",
                    "CRD",
                    "Cash",
                    "unknown",
                    "UNK",
                    "DIS",
                    "DİS",
                    "no cr",
                ]
            ),
            "fare_amount": fare,
            "tip_amount": rng.choice([None, Decimal(0), Decimal(1)]),
            "total_amount": rng.choice([None, fare, fare]),
            "trip_type": rng.choice([None, 1, 2, 3]),
        }

    trips = [generate_trip() for _ in range(1200)]
    trips += trips[:50] + [trips[0]] * 50
    return [{"stage_id": 5 - 3 * n, **row} for n, row in enumerate(trips)]


def _generate_rides(rng: random.Random) -> list[dict]:
    def maybe_replace(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.06 else value

    def make_raw_timestamp(timestamp: datetime) -> str | None:
        edge_cases = [
            "02/30/2016 01:00:00 AM",
            "01/01/2016 00:15:00 AM",
            "1/1/2016 1:00:00 PM",
            "",
        ]
        return maybe_replace(
            f"{timestamp:%m/%d/%Y %I:%M:%S %p}",
            None,
            "01/01/2016 01:00:00 pm",
            *edge_cases,
        )

    def make_raw_amount(value: float) -> str | None:
        return maybe_replace(
            f"${value:.3f}", None, "-$1.005", "$$.5", "$1,200.00", "$", "9999999.995"
        )

    def generate_ride(ride_no: int) -> dict:
        day = rng.choice([datetime(2016, 3, 12), datetime(2016, 5, 30)])
        start = day + timedelta(minutes=15 * rng.randrange(300))
        end = start + timedelta(minutes=maybe_replace(15 * rng.randrange(4), -15, 3000))
        taxi = rng.choice([0, rng.randrange(40), rng.randrange(40)])
        company = f"Firm {taxi // 2 + (taxi % 2 if taxi < 20 and ride_no % 2 else 0)}"
        payment = maybe_replace(
            rng.choice(["Cash", "Card"]), None, "UNKNOWN", "cash", f"New {ride_no}"
        )
        tracts = ["101", "102", "103", "0104", "-1", None]
        return {
            "export_date": date(2016, rng.randrange(6, 9), 5),
            "trip_id": maybe_replace(
                f"{rng.randrange(700):040x}", None, "", "x" * 41, "é", " "
            ),
            "taxi_id": maybe_replace(
                f"taxi {taxi}", None, "", "Firm 1", f"lone {ride_no}"
            ),
            "trip_start_timestamp": make_raw_timestamp(start),
            "trip_end_timestamp": make_raw_timestamp(end),
            "trip_seconds": maybe_replace(600, None, -1),
            "trip_miles": maybe_replace(
                Decimal("1.005"), None, Decimal("9999999.995"), Decimal("-.005")
            ),
            "pickup_census_tract": maybe_replace(
                rng.choice(tracts), "1.0", "1" * 12, ""
            ),
            "dropoff_census_tract": rng.choice([*tracts, "105"]),
            "pickup_community_area": maybe_replace(rng.choice([1, 2, None]), -1, 4, 77),
            "dropoff_community_area": maybe_replace(1, None, 4),
            "fare": make_raw_amount(rng.uniform(3, 50)),
            "tips": make_raw_amount(
                2 * (rng.random() < (0.9 if payment == "Card" else 0.05))
            ),
            "trip_total": make_raw_amount(rng.choice([5, 10])),
            "payment_type": payment,
            "company": maybe_replace(company, None, "UNKNOWN", f"Äußere {ride_no}"),
            "pickup_centroid_latitude": maybe_replace(Decimal("41.123456789"), None),
        }

    rides = [generate_ride(ride_no) for ride_no in range(900)]
    rides += [{**row, "export_date": date(2016, 8, 5)} for row in rides[:40]]
    rides += [{"export_date": date(2016, 1, 5)}] * 2
    return [{"row_id": -n, **row} for n, row in enumerate(rides)]


PERIODS = [201808, 201809, 201811, 201812, 201813, 201901]
PRACTICES = ["A1", " A1 ", "a1", "B22222", "ÄÖÜäöü", "C3"]


def _generate_prescriptions(rng: random.Random) -> list[dict]:
    def generate_row() -> dict:
        period = rng.choice(PERIODS)
        codes = [
            "0101010A0AAAAAA",
            "0101010A0",
            "0101999Z9AAAAAA ",
            "020202",
            "0101",
            "999",
            "\t",
        ]
        return {
            "file_period": period,
            "sha": rng.choice([None, "   ", "LONG", *["Q1 ", "Q2"] * 12]),
            "pct": rng.choice([None, *["P1", "ßßß"] * 12]),
            "practice": rng.choice([None, "", "NOWHERE", "Z9", *PRACTICES * 3]),
            "bnf_code": rng.choice([None, "*NO_DATA*X", "0202020", *codes * 3]),
            "bnf_name": rng.choice(
                [None, "n" * 61, *["µ" * 60, "Tablet".ljust(80)] * 12]
            ),
            "item_count": rng.choice([None, 0, -2, 2**31 - 1, *range(20)]),
            "nic": _generate_amount(rng, None),
            "act_cost": _generate_amount(
                rng, None, "-4", "0", "1", "2", "2", "4", "99999999.99"
            ),
            "quantity": rng.choice([None, 0, 1, 3, 3, 6, 7, 2**31 - 1]),
            "row_period": rng.choice([None, 201701, 201812, -5, *[period] * 30]),
        }

    rows = [generate_row() for _ in range(1500)]
    valid_row = {
        "sha": "Q1",
        "pct": "P1",
        "practice": "A1",
        "bnf_code": "0101",
        "item_count": 1,
    }
    overlong_row = {**valid_row, "sha": "LONG"}
    for period, reject_count in [(201807, 10_001), (201810, 10_000)]:
        period_fields = {"file_period": period, "row_period": period}
        rows += [
            {**valid_row, **period_fields},
            *[{**overlong_row, **period_fields}] * reject_count,
        ]
    return rows + rows[:30]


def _generate_addresses(rng: random.Random) -> list[dict]:
    postcodes = [
        None,
        " ",
        "N/A",
        "AB12CD",
        "ABCDEF 1",
        "ab1 2cd",
        " AB1 2CD ",
        "ABCDE  1",
    ]
    rows = [
        {
            "file_period": period,
            "row_period": rng.choice([None, 201801, *[period] * 10]),
            "practice": practice,
            "practice_name": rng.choice(
                [None, "Old Surgery", "Old Surgery  ", "New Surgery"]
            ),
            "address_part2": rng.choice([None, " 1 Lane", "é" * 50]),
            "postcode_full": rng.choice([*postcodes, *["AB1 2CD"] * 6]),
        }
        for period in [201807, 201810, *PERIODS]
        for practice in [None, *PRACTICES, *PRACTICES[:4]]
    ]
    for period, reject_count in [(201809, 10), (201811, 11)]:
        rows += [{"file_period": period, "address_part4": "x" * 51}] * reject_count
    rng.shuffle(rows)
    return [{"row_id": n, **row} for n, row in enumerate(rows)]


def _generate_substances() -> list[tuple]:
    rows = [
        (201901, "0101010A0 ", "Newest, first"),
        (201901, "0101010A0", " Newest, second"),
        (201901, "0101", None),
        (201808, "0101010A0", "Oldest, but late"),
        (201808, "0101", "Section"),
        (201808, "020202", "Short code"),
        (201811, "0202020", "Listed late"),
        (201809, "0202", "Section listed late"),
        (201808, "999", "Too short to match"),
        (201808, " ", "No code"),
        *[(201808, "0123456789", "Code too long")] * 10,
        (201902, "0101", "From a failed file"),
        (201902, "0101999Z9", "Only in a failed file"),
        *[(201902, "1", "n" * 41)] * 11,
    ]
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def make_prescription_line(
    practice: str, cost: str, period: int = 201812, name: str = "Tab"
) -> str:
    """Build a prescription CSV line, valid unless an argument is malformed."""
    return f"Q1 ,P1,{practice},0101010A0AAAAAA,{name},0002,1,{cost},3,{period}"


def make_address_line(
    practice: str, name: str = "Surgery", period: int = 201812
) -> str:
    """Build an address CSV line, valid unless an argument is malformed."""
    return f"{period},{practice},{name},,,,,AB1 2CD\r"


def _generate_monthly_file_lines() -> list[tuple]:
    def make_rx_file(period: int, *costs: str) -> list[str]:
        return [
            "header",
            *(
                make_prescription_line(practice, cost, period)
                for practice in "ABC"
                for cost in costs
            ),
        ]

    def make_address_file(period: int, practices: str, name: str) -> list[str]:
        return [make_address_line(practice, name, period) for practice in practices]

    names = [
        '"Two\r\nlines "',
        '"Blank\n\nline"',
        f'"Like\n{make_prescription_line("A", "9")}\nit"',
    ]
    names += [
        '"a""\n""b"',
        "n" * 61,
        'stray " quote',
        'stray " again',
        '"x"y',
        '"\r\r\n"',
    ]
    edge_cases = [make_prescription_line("B", "1", 201801, name) for name in names]
    edge_cases += [
        "",
        "cut",
        *make_rx_file(201801, "1e3", " 2.005 ", ""),
        f'{edge_cases[0]},"sur\nplus"',
    ]
    edge_cases += ['"never closed', *make_rx_file(201801, "8", "9", "10")]
    deliveries = [
        {
            "T201801CHEM%20SUBS.CSV": ['"two-line\nheader"', "0101,Section"],
            "T201801ADDR%20BNFT.csv": make_address_file(
                201801, "AB", '"First,\nfloor"'
            ),
            "T201801PDPI%20BNFT.CSV": make_rx_file(201801, "1", "1") + edge_cases,
            "T201802PDPI%20BNFT.CSV": make_rx_file(201802, "2"),
            "T201803ADDR%20BNFT.CSV": make_address_file(201803, "ABC", "Only")
            + ["cut"] * 10,
            "T201803PDPI%20BNFT.CSV": make_rx_file(201803, "3"),
            "T201803PDPI%20BNFT%20PART2.CSV": make_rx_file(201803, "4"),
            "T201804ADDR%20BNFT.CSV": make_address_file(201804, "A", "Failed")
            + ["cut"] * 11,
            "T201804PDPI%20BNFT.CSV": make_rx_file(201804, "5"),
        },
        {
            "T201801CHEM%20SUBS.CSV": ["header", "0101010A0,Substance"],
            "T201801ADDR%20BNFT%20PART2.CSV": make_address_file(
                201801, "BC", "Second part"
            ),
            "T201802PDPI%20BNFT.CSV": make_rx_file(201802, "6") + ["cut"] * 10_001,
            "T201803PDPI%20BNFT%20PART2.CSV": ["only a header"],
            "T201803ADDR%20BNFT.CSV": ["cut"] * 11,
        },
        {
            "T201801ADDR%20BNFT.csv": make_address_file(201801, "C", "Corrected"),
            "T201802ADDR%20BNFT.CSV": make_address_file(201802, "AB", "Late"),
            **dict.fromkeys(
                ["T201803PDPI BNFT.csv", "t201803PDPI%20BNFT.csv"],
                make_rx_file(201803, "7"),
            ),
        },
    ]
    lines = [
        (date(2018, 4, day), name, line_no + line_no // 3 * 16_000, text)
        for day, files in enumerate(deliveries, 1)
        for name, rows in files.items()
        for line_no, text in enumerate("\n".join(rows).split("\n"), 1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def make_download_link(href: str) -> str:
    return f'<a data-ga-event="download" href="{href}">CSV</a>'


def _generate_pages() -> list[tuple]:
    site = "https://files.example/rx"
    pages = [
        make_download_link("https://z.example/T201810PDPI%20BNFT.CSV")
        + make_download_link(f"{site}/T201810PDPI%20BNFT.CSV"),
        make_download_link("http://datagov.ic.example/T201809ADDR%20BNFT.csv")
        + make_download_link("/T201809AREA.csv"),
        f"""<p>1 < 2<A title='a > b' HREF = {site}/t201809ADDR%20BNFT.csv DATA-GA-EVENT=download>
        <a data-href="x.csv" data-ga-event='download' href='HTTP://a&amp;b/T201809CHEM+SUBS.csv'
           href="second.csv"/>
        <a title=' href="in.csv" data-ga-event="download" '><a data-ga-event="download">
        <a data-ga-event="Download" href="case.csv"><a href data-ga-event=download href=b.csv>
        <area data-ga-event="download" href="area.csv"><img alt='{make_download_link("alt.csv")}'>
        <!-- {make_download_link("comment.csv")} --><SCRIPT type=x>s = '{make_download_link("script.csv")}';</SCRIPT>
        <style>/* {make_download_link("style.csv")} */</style>
        <a data-ga-event="down&#108;oad" href=" spaced.cs&#x76;">{make_download_link("data.csv ")}""",
        make_download_link(
            f"{site}/T201899caf%C3%A9 %FF%E2%82 100%+%zz CHEM SUBS PDPI BNFT.csv"
        )
        * 2,
        make_download_link(f"{site}/T201810.csv")
        + make_download_link(f"{site}/T20181AREA.csv")
        + make_download_link(f"{site}/T201810Xcsv"),
        make_download_link("https://a.example/T201810PDPI%20BNFT.CSV")
        + make_download_link(f"{site}/T201809ADDR%20BNFT.csv"),
        "x" * 200_000 + make_download_link(f"{site}/T201811PDPI BNFT.csv"),
        "",
        None,
    ]
    first_fetch = datetime(2019, 3, 10, 1, 30)
    return [
        (-n, site, first_fetch + timedelta(hours=n // 2), html)
        for n, html in enumerate(pages)
    ]


def _generate_sales(rng: random.Random) -> list[dict]:
    ages = [-3, 0, 29, 30, 31, 32, 60, 61, 400, 12_000]
    sales_dates = [None, *(date(2020, 3, 31) - timedelta(days=age) for age in ages)]
    sales = [
        {
            "sales_agent_id": rng.choice([None, 1, 1, 1, *rng.sample(range(90), 8)]),
            "sales_date": rng.choice(sales_dates),
            "software_sales": _generate_amount(
                rng, None, None, None, "-5", "7", "7", "99999999.99"
            ),
            "services_sales": _generate_amount(rng, None, "99999999.99"),
            "sales_commission_percent": rng.choice([None, 0, 13, -7, 2**31 - 1]),
        }
        for _ in range(260)
    ]
    return sales + sales[:20]


def generate_raw_tables() -> dict[str, list]:
    """Generate the rows of every raw table, keyed by table name."""
    rng = random.Random(7)
    lookup_files = {
        "zone_lookup.csv": ZONE_LOOKUP,
        "trip_urls.txt": TRIP_URLS,
        "census_tracts.csv": TRACTS,
        "community_areas.csv": AREAS,
        "country.csv": COUNTRIES,
    }
    return {
        "lookup_lines": make_line_rows(lookup_files),
        "zone_shapes": [
            (zone, 1.5, wkt, None, f"Zone {zone}", None if zone == 1 else "Rough")
            for zone, wkt in SHAPES
        ],
        "cab_trip_lines": make_line_rows(generate_trip_files(rng)),
        "cab_trip_corrections": make_line_rows(CORRECTIONS),
        "cab_trips_staged": _generate_staged_trips(rng),
        "city_rides": _generate_rides(rng),
        "prescriptions": _generate_prescriptions(rng),
        "practice_addresses": _generate_addresses(rng),
        "substances": _generate_substances(),
        "rx_file_lines": _generate_monthly_file_lines(),
        "portal_pages": _generate_pages(),
        "agent_sales": _generate_sales(rng),
        "sales_agents": [(n, None, rng.choice([None, *range(22)])) for n in range(80)],
        "sales_territories": [(n, "Unknown", n % 18 or None) for n in range(20)],
    }
