"""Assemble CSV rows whose quoted fields span lines, without reading a whole file in one task.

A line starts inside a quoted field if the preceding lines contain an odd number of quotes. This
parity is a prefix sum: it is aggregated per block of lines, accumulated across blocks in a table
with one row per block, then resolved within each block. Blocks of only single-line rows skip the
shuffle, unless they contain too few lines to justify a separate scan.

An unmatched quote can extend a row to the end of the file. Each line of a long row is therefore
validated first, and a long malformed row is emitted in block-sized chunks rather than assembled.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from quayside.functions.sql import exprs, literal, with_exprs
from quayside.operators.joins import lookup_join
from quayside.plans.scratch import materialize, materialize_with_metrics
from quayside.sources.lines import LINE_CONTENT_EXPR

_PER_LINE_COLUMNS = ("line_id", "line_no", "line_text")
_POSITION_EXPR = "struct(line_no, line_id)"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_SINGLE_LINE_DEFAULTS = ("1L AS line_count", "false AS runaway")


def assemble_multiline_rows(
    lines: DataFrame, quote: str, is_well_formed: Callable[[str], str], block_lines: int
) -> DataFrame:
    """Assemble `lines` into CSV rows, each with its first line's id and number and a `line_count`.

    A row's `line_text` is its lines' contents joined by line feeds. All other columns together
    identify the file. A malformed row spanning three or more blocks is flagged as `runaway`, and
    its remaining text is emitted as continuation rows with a `line_count` of 0. `is_well_formed`
    builds the SQL predicate that validates the quoting of a text expression.
    """
    file_key_columns = [name for name in lines.columns if name not in _PER_LINE_COLUMNS]
    quote_count_expr = (
        f"length(line_text) - length(replace(line_text, {literal(quote)}, ''))"
    )
    flagged_lines = lines.selectExpr(
        *_PER_LINE_COLUMNS,
        f"struct({', '.join(file_key_columns)}) AS _file",
        f"line_no DIV {block_lines} AS _block",
        f"contains(line_text, {literal(quote)}) AND ({quote_count_expr}) % 2 = 1 AS _toggles",
    )
    # A null line number never matches a block in the join, so only the anti join picks it up.
    blocks, (has_multiline_rows, has_long_rows, needs_separate_scan) = (
        materialize_with_metrics(
            _flag_multiline_blocks(flagged_lines),
            "any(_has_parts)",
            f"any(_block - _opened.line_no DIV {block_lines} > 1)",
            f"sum(IF(_has_parts, 0, _size)) > {block_lines} OR any(_block IS NULL)",
        )
    )
    if not has_multiline_rows:
        return lines.selectExpr("*", *_SINGLE_LINE_DEFAULTS)

    passthrough_lines = flagged_lines.limit(0)
    if needs_separate_scan:
        blocks = blocks.filter("_has_parts")
        passthrough_lines = lookup_join(
            flagged_lines, blocks, ["_file", "_block"], "left_anti"
        )

    lines_with_row_start = _with_row_start(
        lookup_join(flagged_lines, blocks, ["_file", "_block"], "inner")
    )
    row_fragments = with_exprs(
        lines_with_row_start.filter("_inside OR _toggles"),
        _piece=f"greatest(_block - _first.line_no DIV {block_lines} - 1, 0)",
    )
    malformed_rows = _find_malformed_multiline_rows(
        row_fragments, quote, is_well_formed
    )
    malformed_rows = (
        materialize(malformed_rows) if has_long_rows else malformed_rows.limit(0)
    )

    columns = [*_PER_LINE_COLUMNS, "_file"]
    rows = (
        passthrough_lines.select(*columns)
        .union(
            lines_with_row_start.filter("NOT (_inside OR _toggles)").select(*columns)
        )
        .selectExpr("*", *_SINGLE_LINE_DEFAULTS)
        .unionByName(
            _joined(lookup_join(row_fragments, malformed_rows, ["_file", "_first"]))
        )
    )
    return rows.select("*", "_file.*").select(*lines.columns, "line_count", "runaway")


def _flag_multiline_blocks(flagged_lines: DataFrame) -> DataFrame:
    """Return each block's line count (`_size`) and a flag for multiline fragments (`_has_parts`).

    If a block starts inside a quoted field, `_opened` is the position of the line that opened it.
    """
    over_preceding_blocks = (
        f"OVER (PARTITION BY _file ORDER BY _block {_PRECEDING_ROWS_FRAME})"
    )
    return (
        flagged_lines.groupBy(
            "_file", "_block", *exprs(f"IF(_toggles, {_POSITION_EXPR}, NULL) AS toggle")
        )
        .count()
        .groupBy("_file", "_block")
        .agg(
            *exprs(
                "sum(count) AS _size",
                "sum(IF(toggle IS NULL, 0, count)) AS toggles",
                "max(toggle) AS last_toggle",
            )
        )
        .selectExpr(
            "*",
            f"IF(sum(toggles) {over_preceding_blocks} % 2 = 1, max(last_toggle) {over_preceding_blocks}, NULL) AS _opened",
        )
        .selectExpr("*", "_opened IS NOT NULL OR toggles > 0 AS _has_parts")
        .drop("toggles", "last_toggle")
    )


def _with_row_start(lines: DataFrame) -> DataFrame:
    """Add `_inside` (line starts inside quotes) and `_first` (position of the row's first line).

    Both are computed after the shuffle and from the same columns, so downstream consumers that
    need only one of them still share a single scan and shuffle of the lines.
    """
    over_preceding_lines = f"OVER (PARTITION BY _file, _block ORDER BY line_no, line_id {_PRECEDING_ROWS_FRAME})"
    lines_with_quote_state = with_exprs(
        lines.repartition("_file", "_block"),
        _inside=f"isnotnull(_opened) <> (count_if(_toggles) {over_preceding_lines} % 2 = 1)",
        _opened=f"coalesce(max(IF(_toggles, {_POSITION_EXPR}, NULL)) {over_preceding_lines}, _opened)",
    )
    return with_exprs(
        lines_with_quote_state, _first=f"IF(_inside, _opened, {_POSITION_EXPR})"
    )


def _find_malformed_multiline_rows(
    row_fragments: DataFrame, quote: str, is_well_formed: Callable[[str], str]
) -> DataFrame:
    """Find long rows that are unterminated or have a line still malformed after quote balancing."""
    opening_quote, closing_quote = (
        f"IF({condition}, {literal(quote)}, '')"
        for condition in ("_inside", "_stays_open")
    )
    return (
        with_exprs(row_fragments, _stays_open="_inside <> _toggles")
        .groupBy("_file", "_first")
        .agg(
            *exprs(
                "count(*) AS _lines",
                "max(_piece) > 0 AS is_long",
                f"every({is_well_formed(f'concat({opening_quote}, {LINE_CONTENT_EXPR}, {closing_quote})')}) AS sound",
                "any(NOT _stays_open) AS closes",
            )
        )
        .filter("is_long AND NOT (sound AND closes)")
        .select("_file", "_first", "_lines")
    )


def _joined(row_fragments: DataFrame) -> DataFrame:
    # Preserve the line ending on a row's last line, for consistency with single-line rows.
    text_expr = f"IF(_inside AND _toggles, line_text, {LINE_CONTENT_EXPR}) AS text"
    return (
        row_fragments.groupBy(
            "_file",
            "_first",
            "_lines",
            *exprs("IF(_lines IS NULL, 0, _piece) AS piece"),
        )
        .agg(
            *exprs(
                f"sort_array(collect_list(struct(line_no, line_id, {text_expr}))) AS parts"
            )
        )
        .selectExpr(
            "parts[0].line_id AS line_id",
            "parts[0].line_no AS line_no",
            r"array_join(parts.text, '\n') AS line_text",
            "_file",
            "IF(piece = 0, coalesce(_lines, size(parts)), 0) AS line_count",
            "_lines IS NOT NULL AS runaway",
        )
    )
