"""Expected results of the prescription jobs, as DuckDB SQL over the raw tables."""

from quayside.sources.expected import (
    LINE_CONTENT_EXPR,
    NUMBER_PATTERN,
    cast_if,
    split_csv_fields_sql,
    cast_money,
)


def _validated_rows_sql(table: str, reject_budget: int, **max_lengths: int) -> str:
    """Build a subquery of trimmed rows with row-level `rejected` and file-level `failed` flags."""
    trim_exprs = ", ".join(
        f"nullif(trim({name}, ' '), '') AS {name}" for name in max_lengths
    )
    too_long = " OR ".join(
        f"length({name}) > {limit}" for name, limit in max_lengths.items()
    )
    return f"""(
        SELECT
            *, coalesce({too_long}, false) AS rejected, {reject_budget} AS reject_budget,
            count(*) FILTER ({too_long}) OVER (PARTITION BY file_period) > {reject_budget} AS failed
        FROM (SELECT * REPLACE ({trim_exprs}) FROM {table})
    )"""


_ADDRESS_TEXT_COLUMNS = (
    """practice_name address_part1 address_part2 address_part3 address_part4
    postcode_full""".split()
)
_SUBSTANCES = _validated_rows_sql("substances", 10, chem_sub=9, chemical_name=40)
_ADDRESSES = _validated_rows_sql(
    "practice_addresses", 10, practice=6, **dict.fromkeys(_ADDRESS_TEXT_COLUMNS, 50)
)
PRESCRIPTION_ROWS = _validated_rows_sql(
    "prescriptions", 10000, sha=3, pct=3, practice=6, bnf_code=15, bnf_name=60
)

_IN_PERIOD_ROWS = f"(SELECT * FROM {PRESCRIPTION_ROWS} WHERE row_period = file_period)"
_PERIOD_START = "try_strptime(printf('%06d01', row_period), '%Y%m%d')::DATE"
TOTALS = f"sum(item_count)::BIGINT AS item_total, {cast_money('sum(act_cost)')} AS cost_total"

RX_IMPORT_STATUS = "UNION ALL".join(
    f"""
SELECT
    '{kind}' AS file_kind, file_period, count(*) AS rows_read,
    count(*) FILTER (rejected) AS rows_rejected,
    count(*) FILTER (NOT rejected AND NOT failed) AS rows_imported,
    reject_budget,
    CASE WHEN failed THEN 'FAILED' WHEN bool_or(rejected) THEN 'WARN' ELSE 'OK' END AS status
FROM {subquery}
GROUP BY file_period, reject_budget, failed
"""
    for kind, subquery in [
        ("substances", _SUBSTANCES),
        ("addresses", _ADDRESSES),
        ("prescriptions", PRESCRIPTION_ROWS),
    ]
)

# The two dimension tables and the fact table, without surrogate keys.
LATEST_SUBSTANCES = f"""
SELECT DISTINCT ON (chem_sub) chem_sub, chemical_name, file_period AS last_period
FROM (
    SELECT chem_sub, chemical_name, file_period, row_id FROM {_SUBSTANCES}
    WHERE NOT rejected AND NOT failed AND chem_sub IS NOT NULL AND chemical_name IS NOT NULL
    UNION ALL SELECT '*NO_DATA*', '*** DATA MISSING IN LOOKUP TBL ***', NULL, NULL
)
ORDER BY file_period DESC NULLS LAST, row_id DESC
"""

MONTHLY_ADDRESSES = f"""
SELECT DISTINCT ON (row_period, practice)
    row_period, practice, {", ".join(_ADDRESS_TEXT_COLUMNS)}, split_part(postcode_full, ' ', 1) AS postcode
FROM {_ADDRESSES}
WHERE NOT rejected AND NOT failed AND practice IS NOT NULL AND row_period = file_period
    AND strpos(postcode_full, ' ') BETWEEN 1 AND 6
ORDER BY row_id DESC
"""

_PREFIX_JOINS = """
LEFT JOIN codes whole ON length(whole.chem_sub) > 4 AND whole.chem_sub = left(bnf_code, 9)
LEFT JOIN codes section ON length(section.chem_sub) = 4 AND section.chem_sub = left(bnf_code, 4)"""
_MATCHED_CODE = "coalesce(whole.chem_sub, section.chem_sub, '*NO_DATA*')"

LOADED_FACTS = f"""
WITH codes AS MATERIALIZED ({LATEST_SUBSTANCES})
SELECT
    row_period, {_PERIOD_START} AS period_start, sha, pct, practice, bnf_code, bnf_name, item_count,
    nic, act_cost, quantity, chosen.chem_sub, chosen.chemical_name, practice_name, postcode
FROM {PRESCRIPTION_ROWS}
JOIN ({MONTHLY_ADDRESSES}) USING (row_period, practice) {_PREFIX_JOINS}
JOIN codes chosen ON chosen.chem_sub = {_MATCHED_CODE}
WHERE NOT rejected AND NOT failed AND row_period = file_period
    AND sha IS NOT NULL AND pct IS NOT NULL AND bnf_code IS NOT NULL
"""

# The filename marker and fields of each file kind, and the regex and SQL type of each field.
_FILE_FIELDS = {
    ("substances", "CHEM%20SUBS"): ["chem_sub", "chemical_name"],
    ("addresses", "ADDR%20BNFT"): ["row_period", "practice", *_ADDRESS_TEXT_COLUMNS],
    (
        "prescriptions",
        "PDPI%20BNFT",
    ): """
        sha pct practice bnf_code bnf_name item_count nic act_cost quantity row_period""".split(),
}
_MAX_FIELD_LENGTHS = {"sha": 3, "pct": 3, "practice": 6, "bnf_code": 15, "bnf_name": 60}
_FIELD_FORMATS = {
    "row_period": (r"-?0*\d{1,6}", "INT"),
    **{
        name: (f"(?s).{{1,{length}}}", "VARCHAR")
        for name, length in _MAX_FIELD_LENGTHS.items()
    },
    "item_count": (r"-?0*\d{1,9}", "INT"),
    **dict.fromkeys(["nic", "act_cost"], (NUMBER_PATTERN, "DECIMAL(10,2)")),
    "quantity": (r"-?0*\d{1,9}", "INT"),
    **dict.fromkeys(_ADDRESS_TEXT_COLUMNS, ("(?s).{1,50}", "VARCHAR")),
    "chem_sub": ("(?s).{1,9}", "VARCHAR"),
    "chemical_name": ("(?s).{1,40}", "VARCHAR"),
}
_FIELD_TEMPLATE = "nullif(trim(fields[list_position(names, '{}')], ' '), '')"
_KIND_VALUES = ", ".join(
    f"({priority}, '{kind}', '{marker}', {field_names})"
    for priority, ((kind, marker), field_names) in enumerate(_FILE_FIELDS.items())
)

# Defines `deliveries` (files of a known kind) and `parsed` (their typed, validated data rows).
_PARSED_CTES = rf"""
deliveries AS MATERIALIZED (
    SELECT DISTINCT ON (file_name, landed_on) file_name, landed_on, file_kind, names
    FROM (SELECT DISTINCT file_name, landed_on FROM rx_file_lines)
    JOIN (VALUES {_KIND_VALUES}) kinds (turn, file_kind, mark, names) ON contains(file_name, mark)
    WHERE regexp_full_match(file_name, '(?s)T[0-9]{{6}}.*\.(CSV|csv)')
    ORDER BY turn
),
scanned AS (
    SELECT *, {LINE_CONTENT_EXPR} AS content, len(string_split(line_text, '"')) - 1 AS n_quotes,
        (sum(n_quotes) OVER in_order - n_quotes) % 2 = 0 AS opens
    FROM rx_file_lines
    WINDOW in_order AS (PARTITION BY file_name, landed_on ORDER BY line_no, line_id)
),
csv_rows AS MATERIALIZED (
    SELECT
        file_name, landed_on, first(line_id ORDER BY line_no, line_id) AS line_id,
        min(line_no) AS line_no, count(*) AS line_count,
        string_agg(content, chr(10) ORDER BY line_no, line_id) AS text
    FROM (
        SELECT *, sum(opens::INT) OVER (PARTITION BY file_name, landed_on ORDER BY line_no, line_id)
            AS row_no
        FROM scanned
    )
    GROUP BY file_name, landed_on, row_no
),
split AS MATERIALIZED (
    SELECT *, {split_csv_fields_sql("text")} AS fields
    FROM csv_rows JOIN deliveries USING (file_name, landed_on)
    WHERE text <> '' AND (line_no <> 1 OR file_kind = 'addresses')
),
typed AS MATERIALIZED (
    SELECT *, {", ".join(f"{cast_if(_FIELD_TEMPLATE.format(name), *_FIELD_FORMATS[name])} AS {name}" for name in _FIELD_FORMATS)}
    FROM split
),
parsed AS MATERIALIZED (
    SELECT *, CASE
        WHEN fields IS NULL THEN 'quoting'
        WHEN len(fields) < len(names) THEN 'field_count'
        WHEN {" OR ".join(f"{name} IS NULL AND {_FIELD_TEMPLATE.format(name)} IS NOT NULL" for name in _FIELD_FORMATS)}
        THEN 'value' END AS reason
    FROM typed
)"""

RX_CSV_PARSE = f"""
WITH {_PARSED_CTES}
SELECT
    line_id, file_name, landed_on, file_kind, line_count, reason,
    {", ".join(f"if(reason IS NULL, {name}, NULL) AS {name}" for name in _FIELD_FORMATS)}
FROM parsed
"""

RX_DELIVERY_LOAD = f"""
WITH {_PARSED_CTES},
passed AS (
    SELECT file_name, landed_on, d.file_kind, file_name[2:7]::INT AS file_period
    FROM deliveries d LEFT JOIN parsed USING (file_name, landed_on)
    GROUP BY file_name, landed_on, d.file_kind
    HAVING count(reason) <= if(d.file_kind = 'prescriptions', 10000, 10)
),
sound AS MATERIALIZED (
    FROM parsed JOIN (
        SELECT *, landed_on = max(landed_on) OVER (PARTITION BY file_name) AS is_current FROM passed
    ) USING (file_name, landed_on, file_kind)
    WHERE reason IS NULL
),
codes AS MATERIALIZED (
    SELECT chem_sub, min(landed_on) AS since FROM sound WHERE chemical_name IS NOT NULL GROUP BY 1
),
addresses AS (
    SELECT DISTINCT ON (row_period, practice)
        row_period, practice, practice_name, split_part(postcode_full, ' ', 1) AS postcode
    FROM sound
    WHERE is_current AND row_period = file_period AND strpos(postcode_full, ' ') BETWEEN 1 AND 6
    ORDER BY line_id DESC
),
readdressed AS (
    SELECT file_period, max(landed_on) AS latest FROM passed
    WHERE file_kind = 'addresses' GROUP BY 1
)
SELECT
    line_id, file_name, landed_on, greatest(landed_on, latest) AS loaded_on, row_period, sha, pct,
    practice, bnf_code, bnf_name, item_count, nic, act_cost, quantity,
    CASE WHEN whole.since <= loaded_on THEN whole.chem_sub
        WHEN section.since <= loaded_on THEN section.chem_sub ELSE '*NO_DATA*' END AS chem_sub,
    a.practice_name, postcode
FROM sound
JOIN readdressed USING (file_period)
JOIN addresses a USING (row_period, practice) {_PREFIX_JOINS}
WHERE is_current AND row_period = file_period AND sha || pct || bnf_code IS NOT NULL
"""

PRESCRIPTIONS_LOAD_RESUME = f"""
SELECT
    file_period, if(failed, 'pending', 'loaded') AS status,
    count(*) FILTER (row_period >= 201810) AS rows_after_resume,
    count(row_period) AS rows_final, {TOTALS}
FROM (SELECT DISTINCT file_period, failed FROM {PRESCRIPTION_ROWS})
LEFT JOIN ({LOADED_FACTS}) ON row_period = file_period
GROUP BY file_period, failed
"""

RX_MONTH_REPLACE = f"""
SELECT
    row_period, row_period < 201810 AS reloaded, count(*) AS rows_before,
    count(*) FILTER (stays) AS rows_after, {cast_money("sum(act_cost) FILTER (stays)")} AS cost_after
FROM (SELECT *, row_period >= 201810 OR row_period = file_period AS stays FROM prescriptions)
WHERE row_period IS NOT NULL
GROUP BY row_period
"""

RX_LOAD_RECONCILIATION = f"""
SELECT
    file_period,
    CASE WHEN rejected THEN 'rejected'
        WHEN failed THEN 'file_failed'
        WHEN sha || pct || r.practice || bnf_code IS NULL THEN 'missing_key'
        WHEN r.row_period IS DISTINCT FROM file_period THEN 'other_period'
        WHEN postcode IS NULL THEN 'no_address'
        ELSE 'loaded' END AS outcome,
    count(*) AS row_count, {cast_money("sum(act_cost)")} AS cost_total
FROM {PRESCRIPTION_ROWS} r LEFT JOIN ({MONTHLY_ADDRESSES}) USING (row_period, practice)
GROUP BY 1, 2
"""

# Excluded (not rejected) rows of files within budget. `phase` is the file kind's load order.
EXCLUDED_ROWS = f"""
SELECT phase, file_period, outcome, count(*) AS row_count
FROM (
    SELECT 1 AS phase, file_period, CASE WHEN chem_sub IS NULL THEN 'missing_key'
        WHEN chemical_name IS NULL THEN 'missing_name' END AS outcome
    FROM {_SUBSTANCES} WHERE NOT rejected AND NOT failed
    UNION ALL
    SELECT 2, file_period, coalesce(
        fault, if(row_id < max(row_id) OVER (PARTITION BY file_period, practice, fault),
        'superseded', NULL))
    FROM (
        SELECT *, CASE WHEN practice IS NULL THEN 'missing_key'
            WHEN row_period IS DISTINCT FROM file_period THEN 'other_period'
            WHEN coalesce(strpos(postcode_full, ' '), 0) NOT BETWEEN 1 AND 6 THEN 'bad_postcode'
        END AS fault
        FROM {_ADDRESSES} WHERE NOT rejected AND NOT failed
    )
)
WHERE outcome IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 3, file_period, outcome, row_count FROM ({RX_LOAD_RECONCILIATION})
WHERE outcome IN ('missing_key', 'other_period', 'no_address')
"""

RX_SUBSTANCE_RELINK = f"""
WITH codes AS MATERIALIZED (
    SELECT chem_sub, min(file_period) AS since FROM {_SUBSTANCES}
    WHERE NOT rejected AND NOT failed AND chemical_name IS NOT NULL
    GROUP BY chem_sub
)
SELECT
    row_period,
    CASE WHEN whole.since <= row_period THEN whole.chem_sub
        WHEN section.since <= row_period THEN section.chem_sub ELSE '*NO_DATA*' END AS old_chem_sub,
    f.chem_sub AS new_chem_sub, count(*) AS row_count, {TOTALS}
FROM ({LOADED_FACTS}) f {_PREFIX_JOINS}
GROUP BY 1, 2, 3
"""

RX_LOAD_AUDIT = f"""
WITH files AS MATERIALIZED (
    SELECT *, list_position(['substances', 'addresses', 'prescriptions'], file_kind) AS phase
    FROM ({RX_IMPORT_STATUS})
),
left_out AS MATERIALIZED (
    {EXCLUDED_ROWS}
),
imported AS (
    SELECT phase, file_period, rows_imported - coalesce(sum(row_count), 0) AS n
    FROM files LEFT JOIN left_out USING (phase, file_period)
    WHERE status <> 'FAILED'
    GROUP BY phase, file_period, rows_imported
),
entries (phase, file_period, step, log_level, log_message, n) AS (
    SELECT phase, file_period, 1, 'INFO', 'rows imported', n FROM imported
    UNION ALL
    SELECT phase, file_period, 2, 'WARN', 'rows rejected', rows_rejected
    FROM files WHERE status = 'WARN'
    UNION ALL
    SELECT phase, file_period, 3, 'WARN', 'rows left out: ' || outcome, row_count FROM left_out
    UNION ALL
    SELECT
        phase, file_period, 1, 'ERROR',
        'over the budget of ' || reject_budget || ' rejects; the file stays pending', rows_rejected
    FROM files WHERE status = 'FAILED'
    UNION ALL
    SELECT 4, NULL, 1, 'FINISH', 'run finished', coalesce(sum(n), 0) FROM imported
)
SELECT
    row_number() OVER (ORDER BY phase DESC, file_period DESC, step DESC, log_message DESC)
        AS entry_no,
    if(bool_or(log_level = 'ERROR') OVER (), 'FAILED', 'OK') AS run_status,
    log_level,
    'T' || file_period || ['CHEM SUBS', 'ADDR BNFT', 'PDPI BNFT'][phase] || '.csv' AS file_name,
    log_message, n::BIGINT AS row_count
FROM entries
"""

SUBSTANCE_PREFIX_LOOKUP = f"""
WITH codes AS (SELECT DISTINCT chem_sub FROM {_SUBSTANCES})
SELECT
    bnf_code, {_MATCHED_CODE} AS chem_sub,
    CASE WHEN whole.chem_sub IS NOT NULL THEN 'full'
        WHEN section.chem_sub IS NOT NULL THEN 'section' ELSE 'none' END AS match_level,
    count(*) AS row_count, {cast_money("sum(act_cost)")} AS cost_total
FROM {PRESCRIPTION_ROWS} {_PREFIX_JOINS}
WHERE bnf_code IS NOT NULL
GROUP BY 1, 2, 3
"""

RX_SUBSTANCE_TREND = f"""
WITH monthly AS MATERIALIZED (
    SELECT
        chem_sub, row_period, period_start, chemical_name, count(DISTINCT practice) AS practices,
        {TOTALS}
    FROM ({LOADED_FACTS}) GROUP BY 1, 2, 3, 4
)
SELECT m.* EXCLUDE (period_start), {cast_money("m.cost_total - b.cost_total")} AS cost_change
FROM monthly m
LEFT JOIN monthly b
    ON b.chem_sub = m.chem_sub AND b.period_start + INTERVAL 1 MONTH = m.period_start
"""

RX_POSTCODE_SPEND = f"""
SELECT
    postcode, row_period, count(DISTINCT practice) AS practices, count(*) AS row_count, {TOTALS},
    cost_total::DOUBLE / nullif(item_total, 0) AS cost_per_item
FROM {_IN_PERIOD_ROWS} JOIN ({MONTHLY_ADDRESSES}) USING (row_period, practice)
GROUP BY postcode, row_period
"""

RX_ORGANISATION_ROLLUP = f"""
SELECT
    row_period,
    CASE grouping(sha, pct, practice)
        WHEN 7 THEN 'all' WHEN 3 THEN 'sha' WHEN 1 THEN 'pct' ELSE 'practice' END AS rollup_level,
    sha, pct, practice, count(*) AS row_count, count(DISTINCT bnf_code) AS products, {TOTALS}
FROM {_IN_PERIOD_ROWS}
GROUP BY row_period, ROLLUP (sha, pct, practice)
"""

RX_PRACTICE_TOP_PRODUCTS = f"""
SELECT
    practice,
    row_number() OVER (PARTITION BY practice ORDER BY sum(act_cost) DESC, bnf_code)::INT AS rank_no,
    bnf_code, {cast_money("sum(act_cost)")} AS cost_total,
    cost_total::DOUBLE / nullif(sum(sum(act_cost)) OVER (PARTITION BY practice), 0) AS cost_share
FROM {_IN_PERIOD_ROWS}
WHERE practice IS NOT NULL AND bnf_code IS NOT NULL AND act_cost IS NOT NULL
GROUP BY practice, bnf_code
QUALIFY rank_no <= 5
"""

RX_PRICE_OUTLIERS = f"""
WITH priced AS MATERIALIZED (
    SELECT *, (act_cost * 100)::HUGEINT AS cents FROM {_IN_PERIOD_ROWS}
    WHERE practice IS NOT NULL AND bnf_code IS NOT NULL AND quantity > 0 AND act_cost > 0
),
usual AS (
    SELECT bnf_code, row_period, cents AS usual_cents, quantity AS usual_quantity
    FROM priced
    WINDOW product AS (PARTITION BY bnf_code, row_period)
    QUALIFY count(*) OVER product >= 5 AND (count(*) OVER product + 1) // 2
        = row_number() OVER (product ORDER BY (cents << 64) // quantity)
)
SELECT
    practice, row_period, count(*) AS outlier_rows, {cast_money("sum(act_cost)")} AS outlier_cost,
    sum(cents - quantity * usual_cents / usual_quantity) / 100 AS possible_saving
FROM priced JOIN usual USING (bnf_code, row_period)
WHERE cents * usual_quantity > 2 * usual_cents * quantity
GROUP BY practice, row_period
"""

RX_DEMAND_FORECAST = f"""
WITH monthly AS (
    SELECT practice, {_PERIOD_START} AS month, sum(coalesce(item_count, 0)) AS items
    FROM {_IN_PERIOD_ROWS} WHERE practice IS NOT NULL AND month IS NOT NULL
    GROUP BY 1, 2
),
timed AS (
    SELECT *, datediff('month', coming, month) AS t
    FROM (SELECT *, max(month) OVER () + INTERVAL 1 MONTH AS coming FROM monthly)
)
SELECT
    practice, count(*)::INT AS months_observed, strftime(coming, '%Y%m')::INT AS forecast_period,
    regr_slope(items, t) AS items_per_month, greatest(regr_intercept(items, t), 0) AS forecast_items
FROM timed
GROUP BY practice, coming
HAVING count(*) >= 3
"""

PRACTICE_ADDRESS_CHANGES = f"""
WITH addresses AS MATERIALIZED ({MONTHLY_ADDRESSES}),
steps AS (
    SELECT row_period AS later, lag(row_period) OVER (ORDER BY row_period) AS earlier
    FROM (SELECT DISTINCT row_period FROM addresses)
    QUALIFY earlier IS NOT NULL
),
compared AS (
    SELECT
        practice, later AS row_period,
        max(practice_name) FILTER (a.row_period = earlier) AS old_name,
        max(practice_name) FILTER (a.row_period = later) AS new_name,
        max(postcode_full) FILTER (a.row_period = earlier) AS old_postcode,
        max(postcode_full) FILTER (a.row_period = later) AS new_postcode
    FROM addresses a JOIN steps ON a.row_period IN (earlier, later)
    GROUP BY practice, later
)
SELECT
    practice, row_period,
    CASE WHEN old_postcode IS NULL THEN 'appeared' WHEN new_postcode IS NULL THEN 'vanished'
        ELSE concat_ws('_',
            if(old_postcode <> new_postcode, 'moved', NULL),
            if(old_name IS DISTINCT FROM new_name, 'renamed', NULL)
        ) END AS change_type,
    old_name, new_name, old_postcode, new_postcode
FROM compared
WHERE change_type <> ''
"""
