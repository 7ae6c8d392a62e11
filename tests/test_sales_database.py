"""Tests for sales database generation and the country import."""

from datetime import date

from quayside.sales import countries, generate, tables
from tests import awkward
from tests.support import create_lines_df, get_physical_plan, collect_sorted_rows

AS_OF = date(2020, 3, 31)
SIZE = generate.DatasetSize(sales=4000, agents=50, territories=5, agent_id_bound=500)


def test_seeded_generation_is_independent_of_partitioning(spark, monkeypatch):
    def generate_sales(seed):
        return generate.generate_tables(spark, SIZE, seed, AS_OF)[tables.SALES]

    single_partition_rows = collect_sorted_rows(generate_sales(1))
    monkeypatch.setattr(generate, "_MAX_ROWS_PER_TASK", 300)
    assert (
        collect_sorted_rows(generate_sales(1))
        == single_partition_rows
        != collect_sorted_rows(generate_sales(2))
    )
    assert "Exchange" not in get_physical_plan(generate_sales(1))
    assert abs(generate_sales(1).corr("software_sales", "services_sales")) < 0.05


def test_generation_overwrites_existing_database(spark, warehouse):
    warehouse.append(tables.AGENTS, spark.range(900, 999).toDF("sales_agent_id"))
    warehouse.append(tables.COUNTRIES, spark.range(3).toDF("country_id"))
    generate.generate_database(warehouse, SIZE, 1, AS_OF)
    agents = collect_sorted_rows(
        warehouse.read(tables.AGENTS), "sales_agent_id", "sales_agent_name"
    )
    assert agents == [(n, "Unknown") for n in range(1, 51)]
    assert warehouse.read(tables.COUNTRIES).isEmpty()


def test_import_with_invalid_line_leaves_countries_unchanged(spark, warehouse, caplog):
    def run_import(lines):
        return countries.import_countries(
            warehouse, create_lines_df(spark, {"country.csv": lines})
        )

    assert run_import(awkward.COUNTRIES[:2])
    assert not run_import([awkward.COUNTRIES[2], ",No id,a,b,c,d,e,f"])
    assert collect_sorted_rows(warehouse.read(tables.COUNTRIES), "country_id") == [
        (1,),
        (2,),
    ]
    assert "line 2" in caplog.text
