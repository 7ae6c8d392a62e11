"""Cab trip ETL and reports: monthly files in seven layouts are loaded into one trip table."""
