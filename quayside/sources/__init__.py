"""Readers for landed files and raw tables, and storage for warehouse tables."""
