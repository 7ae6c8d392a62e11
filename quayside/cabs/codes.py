"""Static lookups, normalization and domain rules for the codes in trip files."""

from pyspark.sql import DataFrame

from quayside.functions.sql import first_matching_label, position_in, with_exprs
from quayside.functions.text import ascii_lower, is_ascii, matches
from quayside.operators.constraints import DomainRules

# Each lookup maps a label to an optional full name. Entries are in id order, starting at 1.
LOOKUPS: dict[str, dict[str, str | None]] = {
    "cab_type": dict.fromkeys(["yellow", "green", "fhvhv"]),
    "vendor": {
        "CMT": "Creative Mobile Technologies",
        "VTS": "VeriFone Inc.",
        "DDS": "Digital Dispatch Systems",
    },
    "trip_type": dict.fromkeys(["Street-hail", "Dispatch"]),
    "rate_code": dict.fromkeys(
        [
            "Standard rate",
            "JFK",
            "Newark",
            "Nassau or Westchester",
            "Negotiated fare",
            "Group ride",
        ]
    ),
    "license": {"HV0002": "Juno", "HV0003": "Uber", "HV0004": "Via", "HV0005": "Lyft"},
}

# The numeric code and identifying substrings of each payment type. The first match wins.
PAYMENT_TYPES = {
    "credit": ("1", ["cr"]),
    "cash": ("2", ["ca", "cs"]),
    "no charge": ("3", ["no"]),
    "dispute": ("4", ["dis"]),
}


def vendor_code(column: str) -> str:
    """Return SQL mapping a vendor label or number to a single-digit string, or null if invalid."""
    as_digit = f"IF({matches(column, '0*[0-9]')}, right({column}, 1), NULL)"
    return f"coalesce(string({position_in(column, LOOKUPS['vendor'])}), {as_digit})"


def normalize_payment_type(column: str) -> str:
    """Return SQL mapping a code or spelling to its canonical payment type, or null if unknown."""
    by_code = " ".join(
        f"WHEN '{code}' THEN '{name}'" for name, (code, _) in PAYMENT_TYPES.items()
    )
    by_substring = first_matching_label(
        {
            name: " OR ".join(
                f"contains({ascii_lower(column)}, '{sub}')" for sub in substrings
            )
            for name, (_, substrings) in PAYMENT_TYPES.items()
        }
    )
    return f"CASE {column} {by_code} ELSE {by_substring} END"


def normalize_codes(trips: DataFrame) -> DataFrame:
    """Add lookup ids, normalize `vendorid` and `payment_type`, and flag invalid vendors."""
    return with_exprs(
        trips,
        cab_type_id=position_in("vendor_type", LOOKUPS["cab_type"]),
        hvfhs_license_num_id=position_in("hvfhs_license_num", LOOKUPS["license"]),
        vendorid=vendor_code("vendor_id"),
        payment_type=normalize_payment_type("payment_type"),
        vendor_invalid=DOMAIN_RULES["vendor_id"]["code"],
    )


def _three_digit_precision_rule(column: str) -> dict[str, str]:
    return {"precision": f"{column} < -999 OR {column} > 999"}


# Detect values that fit the staging schema but not the trip table's narrower column types.
DOMAIN_RULES: DomainRules = {
    "vendor_id": {
        "code": f"vendor_id IS NOT NULL AND {vendor_code('vendor_id')} IS NULL"
    },
    "store_and_fwd_flag": {
        "length": "length(store_and_fwd_flag) > 1",
        "charset": f"NOT {is_ascii('store_and_fwd_flag')}",
    },
    "rate_code_id": _three_digit_precision_rule("rate_code_id"),
    "pickup_locationid": _three_digit_precision_rule("pickup_locationid"),
    "dropoff_locationid": _three_digit_precision_rule("dropoff_locationid"),
    "trip_distance": {"precision": "abs(trip_distance) >= 1000000000"},
}
