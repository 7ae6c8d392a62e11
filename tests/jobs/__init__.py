"""Tests that compare each built-in job with an independent reference implementation."""
