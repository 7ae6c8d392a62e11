"""Expected results of the sales jobs, as DuckDB SQL over the raw tables."""

from quayside.sources.expected import lookup_lines, lookup_records_sql, cast_money

_COUNTRY_COLUMNS = """country_id country_name anthem_name capital_city continent_name
    country_long_name nationality_name size_comparison""".split()
COUNTRY_LINES = lookup_lines(
    "country.csv", _COUNTRY_COLUMNS, "country_id", header=False, quote="'"
)

COUNTRY_IMPORT = f"""
SELECT id AS country_id, * EXCLUDE (line_id, country_id, id)
FROM {COUNTRY_LINES}
QUALIFY bool_and(id IS NOT NULL) OVER ()
"""


def _rank_by_recent_sales_sql(group_key: str, direction: str, joins: str = "") -> str:
    return f"""
SELECT
    row_number() OVER (ORDER BY total {direction} NULLS LAST, {group_key} NULLS LAST)::INT AS rank_no,
    {group_key}, {cast_money("total")} AS software_sales, number_of_sales
FROM (
    SELECT {group_key}, sum(software_sales) AS total, count(*) AS number_of_sales
    FROM agent_sales {joins}
    WHERE sales_date > DATE '2020-03-01'
    GROUP BY {group_key}
)
QUALIFY rank_no <= 10
"""


_TERRITORY_JOINS = """JOIN sales_agents USING (sales_agent_id)
    JOIN sales_territories t USING (sales_territory_id)"""
_COUNTRY_JOINS = f"{_TERRITORY_JOINS} JOIN {lookup_records_sql(COUNTRY_LINES)} c ON c.id = t.country_id"

REPORT_TOP_AGENTS = _rank_by_recent_sales_sql("sales_agent_id", "DESC")
REPORT_WORST_COUNTRY_IDS = _rank_by_recent_sales_sql(
    "country_id", "ASC", _TERRITORY_JOINS
)
REPORT_WORST_COUNTRIES = _rank_by_recent_sales_sql(
    "country_name", "ASC", _COUNTRY_JOINS
)

REPORT_IDLE_AGENTS = """
SELECT a.*
FROM sales_agents a
LEFT JOIN agent_sales s ON s.sales_agent_id = a.sales_agent_id AND sales_date > DATE '2020-02-29'
WHERE software_sales IS NULL
"""

REPORT_DAYS_SINCE_SALE = """
SELECT *, row_number() OVER (ORDER BY days_since_last_sale DESC, sales_agent_id) AS rank_no
FROM (
    SELECT
        sales_agent_id,
        min(coalesce(DATE '2020-03-31' - sales_date, 9999))::INT AS days_since_last_sale
    FROM sales_agents LEFT JOIN agent_sales USING (sales_agent_id)
    GROUP BY sales_agent_id
)
WHERE days_since_last_sale > 30
"""

SALES_COMMISSION_ROLLUP = f"""
SELECT
    sales_year,
    CASE WHEN grouping(country_id) = 1 THEN 'all'
        WHEN grouping(sales_territory_id) = 1 THEN 'country' ELSE 'territory' END AS rollup_level,
    country_id, sales_territory_id,
    count(*) AS number_of_sales,
    {cast_money("sum(amount)")} AS revenue,
    CAST(sum(amount * rate * 0.01) AS DECIMAL(24,4)) AS commission
FROM (
    SELECT
        year(sales_date)::INT AS sales_year, t.country_id, t.sales_territory_id,
        {cast_money("coalesce(software_sales, 0) + coalesce(services_sales, 0)")} AS amount,
        coalesce(sales_commission_percent, 0) AS rate
    FROM agent_sales
    LEFT JOIN sales_agents a USING (sales_agent_id)
    LEFT JOIN sales_territories t ON t.sales_territory_id = a.sales_territory_id
    WHERE sales_date IS NOT NULL
)
GROUP BY sales_year, ROLLUP (country_id, sales_territory_id)
"""

AGENT_ROLLING_SALES = f"""
SELECT
    sales_agent_id, d.sales_date,
    count(*) FILTER (s.sales_date = d.sales_date) AS day_sales,
    count(*) FILTER (d.sales_date - s.sales_date < 30) AS sales_30d,
    {cast_money("sum(software_sales) FILTER (d.sales_date - s.sales_date < 30)")} AS software_30d,
    min(nullif(d.sales_date - s.sales_date, 0))::INT AS days_since_previous
FROM (SELECT DISTINCT sales_agent_id, sales_date FROM agent_sales) d
JOIN agent_sales s USING (sales_agent_id)
WHERE s.sales_date <= d.sales_date
GROUP BY sales_agent_id, d.sales_date
"""
