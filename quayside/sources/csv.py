"""Typed, positional CSV parsing with a reject reason for each invalid line.

Spark's CSV reader repairs malformed quoting, treats extra fields as errors and only detects invalid
values in the columns that a query selects. A load has to account for every line, so lines are
split and validated here, in one pass of built-in expressions for all layouts of a format.
"""

import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quayside.functions.fields import TEXT, FieldType
from quayside.functions.sql import (
    prevent_filter_pushdown,
    first_matching_label,
    without_whole_stage_codegen,
    literal,
)
from quayside.functions.text import matches
from quayside.sources.lines import LINE_CONTENT_EXPR, LINE_COLUMNS, is_data_line
from quayside.sources.multiline import assemble_multiline_rows

REJECT_COLUMNS = {**LINE_COLUMNS, "reason": "string", "field_no": "int"}

# Distinguishes parse errors from reject reasons added by downstream steps.
IS_MALFORMED = "reason IN ('quoting', 'field_count', 'value')"

# False for the continuation chunks of a very long malformed row.
IS_ROW = "NOT reason <=> 'continued'"


@dataclass(frozen=True)
class Layout:
    """Maps each field position to a column name, or to None if the field is ignored."""

    fields: Sequence[str | None]
    allow_surplus: bool = False

    def position(self, column: str) -> int | None:
        """Return the column's 1-based field position, or None if it is not in the layout."""
        return self.fields.index(column) + 1 if column in self.fields else None


@dataclass(frozen=True)
class CsvFormat:
    """A CSV dialect and schema. Columns in `required` must not be empty.

    Without `layouts`, each line must contain exactly these columns. With multiple layouts, the
    input needs a `layout_index` column that selects the layout for each line.

    With `multiline`, a quoted field may span lines. Each task then sorts `block_lines` lines of a
    file at a time; the block size does not affect row boundaries.
    """

    types: Mapping[str, FieldType]
    layouts: Sequence[Layout] = ()
    required: Collection[str] = ()
    header: bool = True
    separator: str = ","
    quote: str = '"'
    trim: bool = False
    multiline: bool = False
    block_lines: int = 16_384

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[^\w .:-]", self.separator):
            raise ValueError(
                f"{self.separator!r} occurs in values and cannot separate them"
            )

    @property
    def columns(self) -> dict[str, str]:
        return {name: field_type.sql_type for name, field_type in self.types.items()}

    @property
    def field_pattern(self) -> str:
        quote = re.escape(self.quote)
        sep = re.escape(self.separator)
        return f"(?:{quote}(?:[^{quote}]++|{quote}{quote})*+{quote}|[^{quote}{sep}]*+)"

    def is_well_formed(self, content: str) -> str:
        """Return a SQL predicate that every quote encloses a whole field or is doubled in one."""
        field_pattern = self.field_pattern
        separator = re.escape(self.separator)
        return matches(content, f"{field_pattern}(?:{separator}{field_pattern})*+")

    def by_layout(self, build_expr: Callable[[Layout], str]) -> str:
        """Return SQL that evaluates the `build_expr` expression for each line's layout."""
        layout_exprs = [
            build_expr(layout) for layout in self.layouts or [Layout(list(self.types))]
        ]
        if len(layout_exprs) == 1:
            return layout_exprs[0]
        branches = " ".join(
            f"WHEN {index} THEN {expr}" for index, expr in enumerate(layout_exprs)
        )
        return f"CASE layout_index {branches} END"


def parse_lines(lines: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Parse data lines, adding the format's typed columns, `reason` and `field_no`.

    `reason` is null for a valid line, otherwise the first of 'quoting', 'field_count' and 'value'
    that applies. `field_no` is the position of the first invalid value. Empty fields and columns
    missing from a line's layout are null.

    A multiline format yields one record per CSV row, with a `line_count`; see
    `assemble_multiline_rows`. Continuation chunks of a `runaway` row have the reason 'continued'.
    """
    data_filter = is_data_line(csv_format.header)
    content_expr = LINE_CONTENT_EXPR
    reject_conditions = {}
    if csv_format.multiline:
        lines = assemble_multiline_rows(
            lines, csv_format.quote, csv_format.is_well_formed, csv_format.block_lines
        )
        data_filter = f"{data_filter} OR line_count = 0"
        content_expr = f"IF(runaway, NULL, {LINE_CONTENT_EXPR})"
        reject_conditions = {"continued": "line_count = 0"}

    def field_positions_sql(layout: Layout) -> str:
        return f"array({', '.join(str(layout.position(name) or 'NULL') for name in csv_format.types)})"

    def has_invalid_field_count(layout: Layout) -> str:
        return f"size(_fields) {'<' if layout.allow_surplus else '<>'} {len(layout.fields)}"

    typed_columns, invalid_positions = [], []
    for index, (name, field_type) in enumerate(csv_format.types.items()):
        field_expr = f"try_element_at(_fields, _positions[{index}])"
        field_expr = f"trim({field_expr})" if csv_format.trim else field_expr
        typed_columns.append(f"{field_type.read(field_expr)} AS {name}")
        if name in csv_format.required:
            invalid_positions.append(f"IF({name} IS NULL, _positions[{index}], NULL)")
        elif field_type is not TEXT:
            invalid_positions.append(
                f"IF({name} IS NULL AND {field_expr} <> '', _positions[{index}], NULL)"
            )

    has_invalid_quoting = without_whole_stage_codegen("_fields IS NULL")
    reject_conditions |= {
        "quoting": has_invalid_quoting,
        "field_count": csv_format.by_layout(has_invalid_field_count),
    }
    first_invalid_position = (
        f"least({', '.join([*invalid_positions, 'int(NULL)', 'int(NULL)'])})"
    )
    field_no_expr = f"IF({without_whole_stage_codegen('_problem')} IS NULL, {first_invalid_position}, NULL)"
    parsed = (
        lines.filter(data_filter)
        .selectExpr(
            "*",
            f"{content_expr} AS _content",
            f"{csv_format.by_layout(field_positions_sql)} AS _positions",
        )
        .selectExpr("*", f"{_split_fields_sql('_content', csv_format)} AS _fields")
        .selectExpr(
            "*",
            f"{first_matching_label(reject_conditions)} AS _problem",
            *typed_columns,
        )
        .selectExpr("*", f"{field_no_expr} AS field_no")
        .selectExpr(
            *lines.columns,
            *csv_format.types,
            "IF(field_no IS NULL, _problem, 'value') AS reason",
            "field_no",
        )
    )
    return prevent_filter_pushdown(
        parsed.drop("runaway"), *csv_format.required, "reason"
    )


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the valid records from the output of `parse_lines`."""
    return parsed.filter("reason IS NULL").drop("line_text", "reason", "field_no")


def filter_rejects(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines from the output of `parse_lines`, with their raw text."""
    return parsed.filter("reason IS NOT NULL").selectExpr(*REJECT_COLUMNS)


def find_rejects(lines: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Return only the rejects, using a regex fast path to skip parsing trivially valid lines."""
    if csv_format.multiline:
        return filter_rejects(parse_lines(lines, csv_format))
    separator = re.escape(csv_format.separator)
    quote = re.escape(csv_format.quote)

    def build_plain_field_pattern(name: str | None) -> str:
        if name is None:
            return f"[^{quote}{separator}]*+"
        return (r"(?=\w)" if name in csv_format.required else "") + csv_format.types[
            name
        ].plain

    def matches_fast_path(layout: Layout) -> str:
        extra_fields_pattern = (
            f"(?:{separator}[^{quote}]*+)?" if layout.allow_surplus else ""
        )
        fields_pattern = separator.join(map(build_plain_field_pattern, layout.fields))
        return matches("line_text", rf"{fields_pattern}{extra_fields_pattern}\r?")

    return filter_rejects(
        parse_lines(
            lines.filter(f"NOT {csv_format.by_layout(matches_fast_path)}"), csv_format
        )
    )


def _split_fields_sql(content: str, csv_format: CsvFormat) -> str:
    """Return SQL that splits a line into unquoted fields, or null if its quoting is malformed."""
    quote = literal(csv_format.quote)
    separator = literal(csv_format.separator)
    field_pattern = csv_format.field_pattern
    separator_pattern = re.escape(csv_format.separator)
    quoted_fields = f"regexp_extract_all({content} || {separator}, {literal(f'({field_pattern}){separator_pattern}')}, 1)"
    unquoted_field = (
        f"replace(substring(f, 2, length(f) - 2), {quote} || {quote}, {quote})"
    )
    return f"""CASE
        WHEN NOT contains({content}, {quote}) THEN split({content}, {literal(separator_pattern)}, -1)
        WHEN {csv_format.is_well_formed(content)}
            THEN transform({quoted_fields}, f -> IF(startswith(f, {quote}), {unquoted_field}, f))
    END"""
