"""Tests for foreign key enforcement on every write path for parent and child tables."""

import random
from collections import Counter
from dataclasses import replace

import pytest

from quayside import ForeignKey, Table, Warehouse
from quayside.operators.constraints import ConstraintError
from quayside.sources.references import build_foreign_key_report
from quayside.sources.tables import to_ddl
from tests.support import create_df, collect_sorted_rows

MAKERS = Table(
    "shop", "makers", {"maker_id": "int", "name": "string"}, primary_key="maker_id"
)
PRICES = Table(
    "shop",
    "prices",
    {"month": "int", "price_id": "bigint"},
    "month",
    primary_key="price_id",
)
SALES = Table(
    "shop",
    "sales",
    {"month": "int", "till": "int", "price_id": "bigint", "maker_id": "bigint"},
    ("month", "till"),
    foreign_keys=(
        ForeignKey("price_id", PRICES, within="month"),
        ForeignKey("maker_id", MAKERS),
    ),
)
MERGERS = Table(
    "shop",
    "mergers",
    {"buyer": "bigint", "bought": "bigint"},
    bucket_by="buyer",
    foreign_keys=(ForeignKey("buyer", MAKERS), ForeignKey("bought", MAKERS)),
)


@pytest.fixture
def rows(spark):
    return lambda table, *values: create_df(spark, to_ddl(table.columns), values)


@pytest.fixture
def shop(warehouse, rows):
    warehouse.replace(MAKERS, rows(MAKERS, (1, "Ant"), (2, "Bee"), (3, "Cod")))
    warehouse.replace(PRICES, rows(PRICES, (1, 10), (1, 11), (2, 20)))
    warehouse.replace(
        SALES, rows(SALES, (1, 1, 10, 1), (2, 1, 20, None), (2, 2, None, 1))
    )
    return warehouse


def test_referenced_parent_rows_can_be_updated_but_not_deleted(shop, rows, tmp_path):
    files_before = sorted(tmp_path.rglob("*"))
    for operation in (
        lambda: shop.replace(MAKERS, rows(MAKERS, (2, "Bee"))),
        lambda: shop.replace_partitions(PRICES, rows(PRICES, (1, 11))),
        lambda: shop.replace_partitions(PRICES, rows(PRICES), [2]),
        lambda: shop.replace(PRICES, rows(PRICES, (1, 20), (2, 10))),
        lambda: shop.truncate(MERGERS, MAKERS),
        lambda: shop.drop(PRICES),
    ):
        with pytest.raises(ConstraintError, match="from shop.sales to"):
            operation()
    assert sorted(tmp_path.rglob("*")) == files_before

    shop.replace(MAKERS, rows(MAKERS, (1, "Ape"), (4, "Doe")))
    shop.replace_partitions(PRICES, rows(PRICES, (1, 10), (3, 30)))
    assert collect_sorted_rows(shop.read(MAKERS)) == [(1, "Ape"), (4, "Doe")]
    assert collect_sorted_rows(shop.read(PRICES)) == [(1, 10), (2, 20), (3, 30)]


def test_writes_reject_orphan_rows(shop, rows):
    sales_before = collect_sorted_rows(shop.read(SALES))
    for operation in (
        lambda: shop.replace(SALES, rows(SALES, (1, 1, 10, 9))),
        lambda: shop.replace_partitions(
            SALES, rows(SALES, (1, 1, 20, 1), (2, 1, 20, 1))
        ),
        lambda: shop.replace_partitions(SALES, rows(SALES, (3, 1, 10, 1)), [(3, 1)]),
        lambda: shop.append(MERGERS, rows(MERGERS, (1, 9))),
        lambda: shop.replace(MERGERS, rows(MERGERS, (9, 1))),
    ):
        with pytest.raises(ConstraintError, match="a foreign key of shop"):
            operation()
    assert (
        collect_sorted_rows(shop.read(SALES)) == sales_before
        and shop.read(MERGERS).isEmpty()
    )

    shop.replace(MERGERS, rows(MERGERS, (1, None)))
    shop.append(MERGERS, rows(MERGERS, (1, 3)))
    assert collect_sorted_rows(shop.read(MERGERS)) == [(1, None), (1, 3)]
    with pytest.raises(ConstraintError, match="bought"):
        shop.replace(MAKERS, shop.read(MAKERS).filter("maker_id < 3"))


def test_reads_only_child_partitions_with_deleted_parent_keys(shop, rows, monkeypatch):
    read_calls, original_read = [], shop.read
    monkeypatch.setattr(
        shop, "read", lambda *args: read_calls.append(args) or original_read(*args)
    )
    shop.replace(MAKERS, rows(MAKERS, *((n, "Renamed") for n in range(5))))
    shop.replace_partitions(PRICES, rows(PRICES, (2, 20), (2, 21)), [2])
    shop.replace_partitions(PRICES, rows(PRICES, (1, 10)), [1])
    assert [partitions for table, partitions in read_calls if table is SALES] == [{1}]


def test_crash_does_not_publish_unvalidated_parent_or_leave_orphans(
    shop, rows, monkeypatch
):
    def simulate_crash(*_):
        raise SystemExit

    crashing_warehouse = Warehouse(shop.spark, shop.root)
    monkeypatch.setattr(crashing_warehouse, "_require_keys", simulate_crash)
    with pytest.raises(SystemExit):
        crashing_warehouse.replace(MAKERS, rows(MAKERS, (7, "Gnu")))
    assert shop.read(MAKERS).count() == 3

    monkeypatch.setattr(crashing_warehouse, "_register", simulate_crash)
    with pytest.raises(SystemExit):
        crashing_warehouse.truncate(MAKERS, PRICES, SALES)
    assert [shop.read(table).count() for table in (MAKERS, PRICES, SALES)] == [3, 3, 0]
    shop.truncate(MAKERS)
    assert shop.read(MAKERS).isEmpty()


def test_foreign_key_report_counts_violations_from_unchecked_writes(
    warehouse, rows, at_scale
):
    rng = random.Random(0)
    maker_ids = [rng.choice([None, *range(30)]) for _ in range(40)]
    mergers = [(rng.choice([None, 3, 3, rng.randrange(40)]), 3) for _ in range(200)]
    warehouse.replace(MAKERS, rows(MAKERS, *((maker_id, "") for maker_id in maker_ids)))
    warehouse.replace(replace(MERGERS, foreign_keys=()), rows(MERGERS, *mergers))

    def compute_expected_metrics(child_keys):
        orphan_count = sum(
            key is not None and key not in maker_ids for key in child_keys
        )
        invalid_key_count = sum(
            count
            for key, count in Counter(maker_ids).items()
            if key is None or count > 1
        )
        unreferenced_count = sum(
            key is None or key not in child_keys for key in maker_ids
        )
        return (
            len(child_keys),
            child_keys.count(None),
            orphan_count,
            len(maker_ids),
            invalid_key_count,
            unreferenced_count,
            orphan_count + invalid_key_count == 0,
        )

    buyer_ids, bought_ids = zip(*mergers, strict=True)
    assert collect_sorted_rows(
        build_foreign_key_report(warehouse.read, [MAKERS, MERGERS, SALES])
    ) == [
        (
            "shop.mergers",
            "bought",
            "shop.makers",
            *compute_expected_metrics(bought_ids),
        ),
        ("shop.mergers", "buyer", "shop.makers", *compute_expected_metrics(buyer_ids)),
        ("shop.sales", "maker_id", "shop.makers", *compute_expected_metrics([])),
        ("shop.sales", "price_id", "shop.prices", 0, 0, 0, 0, 0, 0, True),
    ]


@pytest.mark.parametrize(
    "key",
    [
        ForeignKey("seller", MAKERS),
        ForeignKey("buyer", SALES),
        ForeignKey("buyer", PRICES, within="month"),
    ],
)
def test_table_definition_rejects_unenforceable_foreign_key(key):
    with pytest.raises(ValueError):
        replace(MERGERS, foreign_keys=(key,))
    assert MAKERS.children == [SALES, MERGERS]
