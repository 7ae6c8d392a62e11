"""Streaming loads and running aggregates that can be stopped and restarted at any time.

State is persisted in warehouse tables rather than on executors. Late data is therefore never
dropped, and there is no watermark for a future-dated row to advance past all other rows.
"""
