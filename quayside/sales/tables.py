"""Table definitions for the sales database."""

from quayside.sources.csv import REJECT_COLUMNS
from quayside.sources.tables import Table

NAMESPACE = "sales"

SALES = Table(
    NAMESPACE,
    "sales",
    {
        "sales_agent_id": "bigint",
        "sales_date": "date",
        "software_sales": "decimal(10,2)",
        "services_sales": "decimal(10,2)",
        "sales_commission_percent": "int",
    },
)
AGENTS = Table(
    NAMESPACE,
    "agents",
    {
        "sales_agent_id": "bigint",
        "sales_agent_name": "string",
        "sales_territory_id": "bigint",
    },
    defaults={"sales_agent_name": "'Unknown'"},
)
TERRITORIES = Table(
    NAMESPACE,
    "territories",
    {
        "sales_territory_id": "bigint",
        "sales_territory_name": "string",
        "country_id": "bigint",
    },
    defaults={"sales_territory_name": "'Unknown'"},
)
COUNTRIES = Table(
    NAMESPACE,
    "countries",
    {
        "country_id": "bigint",
        "country_name": "string",
        "anthem_name": "string",
        "capital_city": "string",
        "continent_name": "string",
        "country_long_name": "string",
        "nationality_name": "string",
        "size_comparison": "string",
    },
)
REJECTED_COUNTRY_LINES = Table(NAMESPACE, "rejected_country_lines", REJECT_COLUMNS)

AGENT_ACTIVITY = Table(
    NAMESPACE,
    "agent_activity",
    {
        "sales_agent_id": "bigint",
        "sales_date": "date",
        "number_of_sales": "bigint",
        "last_sale_date": "date",
        "software_total": "decimal(20,2)",
        "sales_month": "int",
    },
    partition_by="sales_month",
)

ALL = (
    SALES,
    AGENTS,
    TERRITORIES,
    COUNTRIES,
    REJECTED_COUNTRY_LINES,
    AGENT_ACTIVITY,
    AGENT_ACTIVITY.journal,
)
