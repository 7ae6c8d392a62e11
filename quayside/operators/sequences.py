"""Skew-tolerant sessionization and consecutive run detection over each key's time-ordered rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.functions.dates import seconds_between
from quayside.functions.sql import exprs, with_exprs
from quayside.operators.ordering import sorted_slices

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_SECONDS_PER_DAY = 24 * 60 * 60


def has_hot_key(rows: DataFrame, key: str) -> bool:
    """Return whether any non-null key has more rows than a day has start times (one per second)."""
    counts_df = rows.filter(f"{key} IS NOT NULL").groupBy(key).count()
    return not counts_df.filter(f"count > {_SECONDS_PER_DAY}").isEmpty()


def sessionize(
    intervals: DataFrame,
    key: str,
    gap_seconds: int,
    sum_cols: Sequence[str],
    covered_seconds_col: str | None = None,
    busy_keys: bool = True,
) -> DataFrame:
    """Merge each key's intervals (`start_time` to `end_time`) that are under `gap_seconds` apart.

    `sum_cols` are summed, so sessions can be merged again with new intervals. If set,
    `covered_seconds_col` receives the duration covered by at least one interval. This requires
    whole-second timestamps and a positive gap, and drops intervals with a null key or start time.

    Intervals are merged by start time, then by day, and finally by key. A task therefore sorts at
    most one day's distinct start times, after which a key's rows per day are bounded by the number
    of gaps that fit in a day. If `busy_keys` is false (see `has_hot_key`), daily groups are already
    small and the first step is skipped.
    """
    if covered_seconds_col:
        intervals = _split_at_last_midnight(
            intervals.dropna(subset=[key, "start_time"]), key, sum_cols
        )
    if busy_keys:
        intervals = _aggregate_by_start_time(intervals, [key], sum_cols)
    dated_df = with_exprs(intervals, _day="CAST(start_time AS DATE)")
    if covered_seconds_col:
        dated_df = with_exprs(
            dated_df, **{covered_seconds_col: _seconds_after_sql("start_time")}
        )
        sum_cols = [*sum_cols, covered_seconds_col]
    daily_sessions_df = _merge_within_gap(
        dated_df, [key, "_day"], gap_seconds, sum_cols, covered_seconds_col
    )
    return _merge_within_gap(
        daily_sessions_df, [key], gap_seconds, sum_cols, covered_seconds_col
    )


def _aggregate_by_start_time(
    intervals: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    return intervals.groupBy(*keys, "start_time").agg(
        *exprs(
            "max(end_time) AS end_time",
            *(f"sum({name}) AS {name}" for name in sum_cols),
        )
    )


def _merge_within_gap(
    intervals: DataFrame,
    keys: Sequence[str],
    gap_seconds: int,
    sum_cols: Sequence[str],
    covered_seconds_col: str | None,
) -> DataFrame:
    key_window = f"PARTITION BY {', '.join(keys)} ORDER BY start_time"
    prior_end_df = with_exprs(
        intervals, _reach=f"max(end_time) OVER ({key_window} {_PRECEDING_ROWS_FRAME})"
    )
    if covered_seconds_col:
        added_seconds = f"IF(_reach > start_time, {_seconds_after_sql('_reach')}, {covered_seconds_col})"
        prior_end_df = with_exprs(prior_end_df, **{covered_seconds_col: added_seconds})
    is_new_session = (
        f"_reach IS NULL OR {seconds_between('_reach', 'start_time')} >= {gap_seconds}"
    )
    sessionized_df = with_exprs(
        prior_end_df,
        start_time=f"max(IF({is_new_session}, start_time, NULL)) OVER ({key_window})",
    )
    return _aggregate_by_start_time(sessionized_df, keys, sum_cols)


def _seconds_after_sql(time_col: str) -> str:
    return f"greatest({seconds_between(time_col, 'end_time')}, 0)"


def _split_at_last_midnight(
    intervals: DataFrame, key: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Split each multi-day interval at its last midnight. Only the first part keeps `sum_cols`.

    Intervals from earlier days then cover a day either fully or not at all. A daily session that
    they overlap therefore adds only the time after their latest end, which contains no gaps.
    """
    midnight = "CAST(CAST(end_time AS DATE) AS TIMESTAMP_NTZ)"
    crosses_midnight = f"start_time < {midnight} AND {midnight} < end_time"
    parts_sql = f"explode(IF({crosses_midnight}, array('first', 'second'), array('whole'))) AS _part"
    return intervals.selectExpr("*", parts_sql).selectExpr(
        key,
        f"IF(_part = 'second', {midnight}, start_time) AS start_time",
        f"IF(_part = 'first', {midnight}, end_time) AS end_time",
        *(f"IF(_part = 'second', NULL, {name}) AS {name}" for name in sum_cols),
    )


def find_consecutive_runs(
    events: DataFrame, key: str, time_col: str, tiebreak_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's consecutive events with the same non-null `value_col` into runs.

    Returns `run_no` (from 1), the value, `valid_from`, `valid_to` (the next run's start) and the
    `events` count. Runs are detected within sorted slices, then merged across slice boundaries.
    """
    slice_window = f"PARTITION BY {key}, _slice ORDER BY _position"
    partial_runs_df = (
        sorted_slices(
            events.select(key, time_col, tiebreak_col, value_col),
            [key, time_col, tiebreak_col],
        )
        .selectExpr(
            "*",
            f"lag({value_col}) OVER ({slice_window}) AS _previous",
            f"max(_position) OVER (PARTITION BY {key}, _slice) + 1 AS _end",
        )
        .filter(f"NOT _previous <=> {value_col}")
        .selectExpr(
            key,
            "_slice",
            value_col,
            f"{time_col} AS valid_from",
            f"lead({time_col}) OVER ({slice_window}) AS valid_to",
            f"coalesce(lead(_position) OVER ({slice_window}), _end) - _position AS events",
            f"row_number() OVER ({slice_window}) AS _piece_no",
        )
    )

    key_window = f"PARTITION BY {key} ORDER BY _slice"
    boundaries_df = (
        partial_runs_df.groupBy(key, "_slice")
        .agg(
            *exprs(
                "count(*) AS _pieces",
                "min(valid_from) AS _start",
                f"min_by({value_col}, _piece_no) AS _first",
                f"max_by({value_col}, _piece_no) AS _last",
            )
        )
        .selectExpr(
            "*", f"int(_first <=> lag(_last) OVER ({key_window})) AS _continued"
        )
        .selectExpr(
            key,
            "_slice",
            f"sum(_pieces - _continued) OVER ({key_window}) - _pieces AS _runs_before",
            f"lead(_start) OVER ({key_window}) AS _next_start",
        )
    )
    return (
        partial_runs_df.join(boundaries_df, [key, "_slice"])
        .groupBy(key, *exprs("_runs_before + _piece_no AS run_no"), value_col)
        .agg(
            *exprs(
                "min(valid_from) AS valid_from",
                "max_by(coalesce(valid_to, _next_start), _slice) AS valid_to",
                "sum(events) AS events",
            )
        )
    )
