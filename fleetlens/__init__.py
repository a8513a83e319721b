"""Warehouse loads, rollups and reports for a food-delivery fleet, built on PySpark."""

__version__ = "0.1.0"
