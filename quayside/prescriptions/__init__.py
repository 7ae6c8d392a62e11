"""Ingestion and reporting for monthly substance, address and prescribing files."""
