"""Readers: source tables, CSV reports, JSON pages, ERP dumps, delimited exports and stored queries."""
