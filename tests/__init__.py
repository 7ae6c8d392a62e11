"""Test suite for the library."""
