"""Cab zones: shapes, the zone dimension and its grids, and trip-to-zone assignment."""
