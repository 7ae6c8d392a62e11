"""Date arithmetic on timezone-naive timestamps and YYYYMM periods.

`date_trunc` and `timestampdiff` convert naive timestamps through the session time zone, which
shifts values that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import date


def date_literal(day: date) -> str:
    """Format `day` as a SQL date literal."""
    return f"DATE '{day.isoformat()}'"


def month_start(ts: str) -> str:
    """Truncate `ts` to the first day of the month."""
    return f"trunc(CAST({ts} AS DATE), 'MONTH')"


def hour_start(ts: str) -> str:
    """Truncate `ts` to the start of the hour."""
    return (
        f"(CAST(CAST({ts} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({ts})))"
    )


def seconds_between(start: str, end: str) -> str:
    """Return the duration from `start` to `end`, truncated to whole seconds."""
    return f"CAST({end} - {start} AS BIGINT)"


def is_valid_period(period: str) -> str:
    """Check whether a YYYYMM period is a valid month in the years 1 to 9999."""
    return f"({period} > 100 AND {period} < 1000000 AND {period} % 100 > 0 AND {period} % 100 < 13)"


def period_start(period: str) -> str:
    """Return the first day of a YYYYMM period, or null if the period is invalid."""
    first_day = f"make_date(int({period} DIV 100), {period} % 100, 1)"
    return f"IF({is_valid_period(period)}, {first_day}, NULL)"


def period_to_month_index(period: str) -> str:
    """Convert a YYYYMM period to a consecutive month index, or null if the period is invalid."""
    return f"IF({is_valid_period(period)}, int({period} DIV 100) * 12 + {period} % 100 - 1, NULL)"


def month_index_to_period(month_index: str) -> str:
    """Convert a month index from `period_to_month_index` back to a YYYYMM period."""
    return f"(int(({month_index}) DIV 12) * 100 + ({month_index}) % 12 + 1)"


def date_to_period(ts: str) -> str:
    """Convert a date or timestamp to an integer YYYYMM period."""
    return f"year({ts}) * 100 + month({ts})"
