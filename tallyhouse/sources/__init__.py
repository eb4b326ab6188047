"""Data sources and sinks: source tables, CSV files, the warehouse and scratch storage."""
