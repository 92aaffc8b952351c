"""Tillhouse: an online shop's order warehouse, built from Spark jobs."""

__version__ = "0.1.0"
