"""Sales: a snowflake schema of sales, agents, territories and countries, and reports on it."""
