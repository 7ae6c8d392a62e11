"""Tests that the organisation rollup shuffles one row per practice, not per practice and product."""

from decimal import Decimal

from quayside.prescriptions import expected, queries
from tests.support import RawTables, count_shuffled_rows, write_tables


def make_prescription_row(
    sha, pct, practice, code, items=1, cost=Decimal("2.50"), month=201812
):
    """Build a synthetic prescription row."""
    return 201812, sha, pct, practice, code, "Product", items, cost, cost, 1, month


def test_rollup_shuffles_fewer_rows_than_it_reads(spark, tmp_path):
    rows = [
        make_prescription_row("Z10", "A0X", f"P{n}", f"C{c}")
        for n in range(50)
        for c in range(40)
    ]
    input_dir = write_tables(tmp_path, {"prescriptions": rows})
    assert (
        0
        < count_shuffled_rows(queries.rx_organisation_rollup(spark, str(input_dir)))
        < len(rows) / 4
    )
    RawTables(spark, input_dir).check(
        queries.rx_organisation_rollup, expected.RX_ORGANISATION_ROLLUP
    )


def test_null_and_duplicate_codes_are_grouped_separately_from_totals(spark, tmp_path):
    rows = [
        make_prescription_row(sha, pct, practice, code)
        for sha in ("Z10", None)
        for pct in ("A0X", " ", None)
        for practice, codes in [
            ("P1", ["A", "A ", "a"]),
            ("P2", ["A", "B"]),
            (None, ["C", None]),
        ]
        for code in codes
    ]
    rows += [make_prescription_row("Z11", "B0X", "P1", None, None, None)] * 2
    rows += [
        make_prescription_row("Z12", "C0X", "P3", "D", month=month)
        for month in (201811, None)
    ]
    tables = RawTables(spark, write_tables(tmp_path, {"prescriptions": rows}))
    totals = tables.check(
        queries.rx_organisation_rollup, expected.RX_ORGANISATION_ROLLUP
    )
    assert [row.products for row in totals if row.rollup_level == "all"] == [4]
    assert [row[5:] for row in totals if row.sha == "Z11"] == [(2, 0, None, None)] * 3
