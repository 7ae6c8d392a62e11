"""Test that the substance trend counts practices with bounded task sizes as the input grows."""

from collections import Counter
from decimal import Decimal

import pytest

from quayside.prescriptions import expected, queries, reports
from tests.support import RawTables, settings, write_tables

MONTHS = (201812, 201901)
TASK_ROWS = 100


def make_skewed_prescribing_tables(num_practices: int) -> dict[str, list]:
    """Build synthetic tables: practice 0 has half the rows, and every seventh practice has no address."""
    items = [
        ("0101010A0AAAAAA", 1, Decimal("2.50")),
        ("0101010A0BBAAAA", 2, Decimal("-0.75")),
        ("0202020B0AAAAAA", None, None),
        ("9999999Z9AAAAAA", 999_999_999, Decimal("99999999.99")),
    ]
    prescriptions = [
        (month, "Z10", "A0X", f"P{n}", code, "Product", count, cost, cost, 1, month)
        for n in [*range(num_practices), *[0] * num_practices]
        for month in MONTHS
        for code, count, cost in items
    ]
    address_keys = [
        (month, f"P{n}") for n in range(num_practices) if n % 7 != 1 for month in MONTHS
    ]
    addresses = [
        (row_id, month, month, practice, "Surgery", None, None, None, None, "AB1 2CD")
        for row_id, (month, practice) in enumerate(address_keys * 2)
    ]
    substances = [
        (1, MONTHS[0], "0101010A0", "Substance"),
        (2, MONTHS[0], "0202", "Section"),
    ]
    return {
        "prescriptions": prescriptions,
        "practice_addresses": addresses,
        "substances": substances,
    }


@pytest.mark.parametrize("practices", [60, 240])
def test_task_size_is_bounded_regardless_of_practice_count_and_skew(
    spark, tmp_path, monkeypatch, practices
):
    original_substance_trend = reports.substance_trend
    rows_by_task = Counter()

    def substance_trend_spy(facts_df):
        with_task_id_df = facts_df.selectExpr("*", "spark_partition_id() AS task")
        rows_by_task.update(row.task for row in with_task_id_df.collect())
        return original_substance_trend(facts_df)

    monkeypatch.setattr(reports, "substance_trend", substance_trend_spy)
    tables = RawTables(
        spark, write_tables(tmp_path, make_skewed_prescribing_tables(practices))
    )
    with settings(spark, {"spark.quayside.taskRows": str(TASK_ROWS)}):
        rows = tables.check(queries.rx_substance_trend, expected.RX_SUBSTANCE_TREND)
    assert len(rows) == 3 * len(MONTHS)
    assert max(rows_by_task.values()) <= TASK_ROWS
