"""Layered (bronze, silver, gold) retail order analytics on PySpark."""

__version__ = "0.1.0"
