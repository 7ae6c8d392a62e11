"""Tests that multiline CSV parsing minimizes input scans. All input lines are synthetic."""

import pytest

from quayside.functions import fields
from quayside.sources.csv import CsvFormat, parse_lines
from quayside.sources.lines import LINE_COLUMNS
from quayside.sources.tables import to_ddl
from tests.support import (
    create_df,
    sort_rows,
    create_lines_df,
    collect_sorted_rows,
    get_executed_plan_lines,
)

CSV = CsvFormat(
    dict.fromkeys("ab", fields.TEXT), header=False, multiline=True, block_lines=8
)


@pytest.mark.parametrize(("plain_lines", "scans"), [(0, 1), (3, 1), (40, 2)])
def test_single_line_and_multiline_records_share_one_scan_and_shuffle(
    spark, tmp_path, plain_lines, scans
):
    files = {
        "notes.csv": ["1,x", '2,"y', 'z"'] * 10,
        "plain.csv": ["3,w"] * plain_lines,
    }
    create_lines_df(spark, files).write.parquet(str(tmp_path / "lines"))
    parsed_df = parse_lines(spark.read.parquet(str(tmp_path / "lines")), CSV)

    plan_lines = get_executed_plan_lines(parsed_df)
    assert (
        sum(line.startswith("FileScan") and "line_text" in line for line in plan_lines)
        == scans
    )
    assert (
        sum(line.startswith("Exchange") and "_block" in line for line in plan_lines)
        == 1
    )
    expected = [("1", "x"), ("2", "y\nz")] * 10 + [("3", "w")] * plain_lines
    assert collect_sorted_rows(parsed_df, "a", "b") == sort_rows(expected)


@pytest.mark.parametrize("unnumbered", [[], ["5,v"], ['5,"v', '6,"v']])
def test_records_are_preserved_with_nulls_and_duplicate_lines(spark, unnumbered):
    lines = [
        *[(1, "a.csv", 1, "1,x")] * 2,
        (2, "a.csv", 2, None),
        (3, "a.csv", 7, '2,"y'),
        *[(4, "a.csv", 8, "again")] * 2,
        (5, "a.csv", 8, None),
        (6, "a.csv", 9, 'z"'),
        (7, None, 1, '3,"no'),
        (8, None, 2, 'name"'),
        (9, "b.csv", 1, None),
        (10, "b.csv", 2, ""),
        (11, "b.csv", 3, "4,w"),
        *((12, "a.csv", None, text) for text in unnumbered),
    ]
    parsed_df = parse_lines(create_df(spark, to_ddl(LINE_COLUMNS), lines), CSV)
    assert collect_sorted_rows(parsed_df, "line_id", "line_count", "line_text") == [
        *[(1, 1, "1,x")] * 2,
        (3, 5, '2,"y\nagain\nagain\nz"'),
        (7, 2, '3,"no\nname"'),
        (11, 1, "4,w"),
        *((12, 1, text) for text in unnumbered),
    ]
