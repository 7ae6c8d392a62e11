"""DuckDB SQL for reading the source formats, shared by the `expected` modules.

Those modules provide a simple reference implementation of each job, independent of the library's
expressions, for the tests to compare results against.
"""

from collections.abc import Sequence

NUMBER_PATTERN = r"-?([0-9]+(\.[0-9]+)?|\.[0-9]+)"
LINE_CONTENT_EXPR = r"regexp_replace(line_text, '\r$', '')"


def cast_if(expr: str, pattern: str, sql_type: str) -> str:
    """Return SQL that casts `expr` if it matches `pattern` and fits `sql_type`, else null."""
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS {sql_type}), NULL)"


def cast_money(amount: str) -> str:
    return f"CAST({amount} AS DECIMAL(20,2))"


def split_csv_fields_sql(content: str, quote: str = '"') -> str:
    """Return SQL that splits a line into fields. Empty fields and malformed lines become null."""
    q = quote.replace("'", "''")
    field_pattern = f"({q}(?:[^{q}]|{q}{q})*{q}|[^{q},]*)"
    return f"""CASE WHEN regexp_full_match({content} || ',', '({field_pattern},)*') THEN [
        nullif(if(starts_with(f, '{q}'), replace(f[2:-2], '{q}{q}', '{q}'), f), '')
        FOR f IN regexp_extract_all({content} || ',', '{field_pattern},', 1)
    ] END"""


def lookup_lines(
    file_name: str,
    columns: Sequence[str],
    id_column: str,
    header: bool = True,
    quote: str = '"',
) -> str:
    """Return a subquery that parses a lookup file's data lines. `id` is null for invalid lines."""
    select_list = ", ".join(
        f"fields[{position}] AS {name}" for position, name in enumerate(columns, 1)
    )
    record_id = cast_if(
        f"fields[{columns.index(id_column) + 1}]", "-?[0-9]{1,18}", "BIGINT"
    )
    return f"""(
        SELECT line_id, {select_list}, CASE WHEN len(fields) = {len(columns)} THEN {record_id} END AS id
        FROM (
            SELECT line_id, {split_csv_fields_sql(LINE_CONTENT_EXPR, quote)} AS fields
            FROM lookup_lines
            WHERE file_name = '{file_name}' AND {LINE_CONTENT_EXPR} <> '' AND NOT ({header} AND line_no = 1)
        )
    )"""


def lookup_records_sql(lines_sql: str) -> str:
    """Return a subquery that selects the valid records from `lookup_lines`."""
    return f"(SELECT * FROM {lines_sql} WHERE id IS NOT NULL)"


def first_records_sql(lines_sql: str) -> str:
    """Return a subquery that deduplicates `lookup_lines` to the first valid record per id."""
    return f"(SELECT DISTINCT ON (id) * FROM {lookup_records_sql(lines_sql)} ORDER BY line_id)"
