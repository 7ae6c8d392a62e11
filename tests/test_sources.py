"""Tests for reading text files and writing tables. The malformed lines are synthetic."""

import csv as plain_csv
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from quayside import LandingFolder, Table, Warehouse
from quayside.functions import fields
from quayside.sources.csv import (
    CsvFormat,
    Layout,
    find_rejects,
    parse_lines,
    filter_valid_records,
    filter_rejects,
)
from tests.support import (
    create_df,
    create_lines_df,
    collect_sorted_rows,
    settings,
    write_files,
)

ID_NAME_FIELDS = {"id": fields.integer(3), "name": fields.text(8)}
PEOPLE = Table(
    "crm", "people", {"id": "bigint", "name": "string"}, defaults={"name": "'nobody'"}
)
MONTHS = Table("crm", "months", {"month": "int", "id": "bigint"}, partition_by="month")


def test_each_line_is_parsed_or_rejected_with_first_error(spark):
    lines = [
        "id,name",
        '1,"a,""b"""\r',
        "",
        "2,",
        '3,a"b',
        "4",
        "5,a,b",
        "x,too long a name",
        ",a",
    ]
    lines_df = create_lines_df(spark, {"people.csv": lines})
    csv_format = CsvFormat(ID_NAME_FIELDS, required=["id"])
    parsed_df = parse_lines(lines_df, csv_format)
    assert collect_sorted_rows(filter_valid_records(parsed_df), "id", "name") == [
        (1, 'a,"b"'),
        (2, None),
    ]
    assert collect_sorted_rows(
        filter_rejects(parsed_df), "line_no", "reason", "field_no"
    ) == [
        (5, "quoting", None),
        (6, "field_count", None),
        (7, "field_count", None),
        (8, "value", 1),
        (9, "value", 1),
    ]
    assert collect_sorted_rows(
        find_rejects(lines_df, csv_format)
    ) == collect_sorted_rows(filter_rejects(parsed_df))


def test_custom_dialect_selects_and_trims_fields(spark):
    layout = Layout(["name", None, "id"], allow_surplus=True)
    csv_format = CsvFormat(
        ID_NAME_FIELDS, [layout], header=False, separator=";", quote="'", trim=True
    )
    lines_df = create_lines_df(
        spark, {"people.csv": ["'it''s; ok';any; 7 ;more", '"a"       ;;   ']}
    )
    valid_df = filter_valid_records(parse_lines(lines_df, csv_format))
    assert collect_sorted_rows(valid_df, "id", "name") == [
        (None, '"a"'),
        (7, "it's; ok"),
    ]


def test_long_quoted_field_is_not_truncated(spark):
    csv_format = CsvFormat({"text": fields.TEXT}, header=False)
    lines_df = create_lines_df(spark, {"long.csv": ['"' + 'a"",' * 100_000 + '"']})
    assert collect_sorted_rows(parse_lines(lines_df, csv_format), "length(text)") == [
        (300_000,)
    ]


def test_line_numbers_are_contiguous_across_splits_and_part_files(spark, tmp_path):
    lines = [f"line {n}\r" if n % 7 else "" for n in range(1, 3001)]
    write_files(
        tmp_path, {"a [1] 100%+.csv": lines, "unread.csv": ["x"], "_hidden": ["x"]}
    )
    write_files(tmp_path / "b.csv", {"part-0": lines[:1000], "part-1": lines[1000:]})
    folder = LandingFolder(spark, str(tmp_path))
    assert folder.landed() == ["a [1] 100%+.csv", "b.csv", "unread.csv"]

    file_ids = {"a [1] 100%+.csv": 1, "b.csv": 2}
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        multi_split_rows = collect_sorted_rows(folder.read(file_ids))
    assert [row[1:] for row in multi_split_rows] == [
        (name, n, line) for name in file_ids for n, line in enumerate(lines, 1)
    ]
    assert len({row[0] for row in multi_split_rows}) == 6000
    assert multi_split_rows == collect_sorted_rows(folder.read(file_ids))


def test_line_numbers_are_stable_when_split_size_changes_between_reads(spark, tmp_path):
    write_files(tmp_path, {"a.csv": [str(n) for n in range(1, 3001)]})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = LandingFolder(spark, str(tmp_path)).file("a.csv")
    assert lines_df.sparkSession is spark
    for split_bytes in ("300", "1000000"):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            assert collect_sorted_rows(lines_df, "line_id", "line_text") == [
                (n, str(n)) for n in range(1, 3001)
            ]


@pytest.mark.parametrize(
    ("split_bytes", "block_lines"), [(700, 2), (3000, 37), (10**6, 10**6)]
)
def test_multiline_fields_match_python_csv_reader(
    spark, tmp_path, split_bytes, block_lines
):
    rng, columns = random.Random(0), ["a", "b", "c"]

    def make_random_field(row_no):
        tokens = ["x", "é", " ", ",", '"', '""'] + ["\n", "\n\n", '"\n'] * (
            row_no % 100 < 60
        )
        return "".join(rng.choices(tokens, k=rng.choice([0, 1, 3, 3, 20])))

    with open(tmp_path / "notes.csv", "w+", newline="") as file:
        plain_csv.writer(file).writerows(
            [make_random_field(n) for _ in columns] for n in range(400)
        )
        file.seek(0)
        _, *expected_rows = (
            tuple(value or None for value in row) for row in plain_csv.reader(file)
        )

    csv_format = CsvFormat(
        dict.fromkeys(columns, fields.TEXT), multiline=True, block_lines=block_lines
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        parsed_df = parse_lines(
            LandingFolder(spark, str(tmp_path)).file("notes.csv"), csv_format
        )
        rows = collect_sorted_rows(parsed_df, "line_no", "reason", *columns)
    assert [row[1:] for row in rows] == [(None, *row) for row in expected_rows]


def test_stray_quote_does_not_merge_rest_of_file_into_one_row(spark, at_scale):
    filler = ["9,z", ""] * 50
    files = {
        "unclosed.csv": ["1,a", '2,"b', *filler],
        "malformed.csv": ['2,b"', *filler, '3,c"', "1,a"],
        "sound.csv": ['1,a,"long surplus', *filler, '"'],
    }
    layout = Layout(list(ID_NAME_FIELDS), allow_surplus=True)
    csv_format = CsvFormat(
        ID_NAME_FIELDS, [layout], header=False, multiline=True, block_lines=8
    )
    rows = sorted(parse_lines(create_lines_df(spark, files), csv_format).collect())
    assert [
        (row.id, row.line_count, row.reason)
        for row in rows
        if row.reason != "continued"
    ] == [
        *((1, 1, None), (None, 101, "quoting")),
        *((None, 102, "quoting"), (1, 1, None)),
        (1, 102, None),
    ]
    assert (
        max(row.line_text.count("\n") for row in rows if row.reason)
        < 2 * csv_format.block_lines
    )
    for name, lines in files.items():
        assert "\n".join(
            row.line_text for row in rows if row.file_name == name
        ) == "\n".join(lines)


def test_table_supports_append_and_overwrite_from_itself(spark, warehouse):
    assert collect_sorted_rows(warehouse.read(PEOPLE)) == []
    warehouse.append(PEOPLE, spark.range(1))
    warehouse.replace(
        PEOPLE, warehouse.read(PEOPLE).selectExpr("id + 5 AS id", "'x' AS name")
    )
    warehouse.append(PEOPLE, spark.range(1))
    assert collect_sorted_rows(Warehouse(spark, warehouse.root).read(PEOPLE)) == [
        (0, "nobody"),
        (5, "x"),
    ]


def test_failed_writes_and_audits_leave_tables_unchanged(spark, warehouse):
    def fail_audit(written_df):
        raise ValueError(f"{written_df.count()} rows")

    warehouse.append(PEOPLE, spark.range(1))
    warehouse.replace_partitions(MONTHS, spark.sql("SELECT 1 AS month, 7 AS id"))
    failing_df = spark.range(9).selectExpr(
        "IF(id = 8, raise_error('lost'), id) AS id", "1 AS month"
    )
    for write, table in [
        (warehouse.replace, PEOPLE),
        (warehouse.replace_partitions, MONTHS),
    ]:
        with pytest.raises(PySparkException):
            write(table, failing_df)
    with pytest.raises(ValueError, match="3 rows"):
        warehouse.append(PEOPLE, spark.range(3), audit=fail_audit)
    assert collect_sorted_rows(warehouse.read(PEOPLE)) == [(0, "nobody")]
    assert collect_sorted_rows(warehouse.read(MONTHS)) == [(1, 7)]


def test_replace_partitions_clears_targets_without_new_rows_and_preserves_others(
    spark, tmp_path
):
    def make_months_df(*rows):
        return create_df(spark, "month int, id bigint", rows)

    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace_partitions(MONTHS, make_months_df((1, 10), (2, 20), (3, 30)))
    files_before = sorted(tmp_path.glob("**/month=3/*"))
    warehouse.replace_partitions(MONTHS, make_months_df((1, 11), (3, 31)), [1, 2])
    assert collect_sorted_rows(warehouse.read(MONTHS)) == [(1, 11), (3, 30)]
    assert collect_sorted_rows(warehouse.read(MONTHS, [3, 4])) == [(3, 30)]
    assert sorted(tmp_path.glob("**/month=3/*")) == files_before


def test_table_supports_multiple_partition_columns(spark, tmp_path):
    columns = {**MONTHS.columns, "part": "string"}
    parts_table = Table("crm", "parts", columns, partition_by=("month", "part"))
    rows = [(1, 10, "a"), (1, 11, "b/%"), (2, 20, "a"), (2, 21, "b/%")]
    warehouse = Warehouse(spark, str(tmp_path), catalog_prefix="split")
    warehouse.replace_partitions(
        parts_table, create_df(spark, "month int, id bigint, part string", rows)
    )

    negated_df = (
        warehouse.read(parts_table)
        .filter("id <> 11")
        .selectExpr("month", "-id AS id", "part")
    )
    warehouse.replace_partitions(parts_table, negated_df, [(1, "b/%"), (2, "a")])
    assert collect_sorted_rows(spark.table("split_crm.parts"), "id") == [
        (-20,),
        (10,),
        (21,),
    ]
    assert collect_sorted_rows(warehouse.read(parts_table, [1, (2, "b/%")]), "id") == [
        (10,),
        (21,),
    ]


def test_run_removes_only_its_own_superseded_versions(spark, tmp_path):
    Warehouse(spark, str(tmp_path)).replace(PEOPLE, spark.range(1))
    later_run = Warehouse(spark, str(tmp_path))
    for _ in range(7):
        later_run.replace(PEOPLE, spark.range(1, numPartitions=1))
    versions = sorted(
        int(path.name[1:]) for path in Path(tmp_path, "crm", "people").iterdir()
    )
    assert versions == [1, 4, 5, 6, 7, 8]


def test_catalog_stays_in_sync_with_table_changes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), catalog_prefix="shop")
    warehouse.create(PEOPLE, MONTHS)
    assert (
        "DEFAULT 'nobody'" in spark.sql("SHOW CREATE TABLE shop_crm.people").first()[0]
    )

    warehouse.replace(PEOPLE, spark.range(1))
    warehouse.append(PEOPLE, spark.range(1, 2))
    warehouse.replace_partitions(MONTHS, spark.sql("SELECT 1 AS month, 1 AS id"))
    join_query = (
        "SELECT id, month FROM shop_crm.people LEFT JOIN shop_crm.months USING (id)"
    )
    assert collect_sorted_rows(spark.sql(join_query)) == [(0, None), (1, 1)]

    warehouse.truncate(MONTHS)
    assert collect_sorted_rows(spark.sql(join_query)) == [(0, None), (1, None)]
    warehouse.drop(PEOPLE)
    assert spark.catalog.databaseExists("shop_crm")
    warehouse.drop(MONTHS)
    assert not spark.catalog.databaseExists("shop_crm")
    assert collect_sorted_rows(warehouse.read(PEOPLE)) == []


def test_create_does_not_overwrite_unrelated_catalog_tables(spark, tmp_path):
    spark.sql(f"CREATE DATABASE theirs_crm LOCATION '{tmp_path}/theirs'")
    spark.range(3).write.saveAsTable("theirs_crm.people")
    with pytest.raises(ValueError, match="another catalog prefix"):
        Warehouse(spark, str(tmp_path / "ours"), catalog_prefix="theirs").create(PEOPLE)
    assert spark.table("theirs_crm.people").count() == 3
