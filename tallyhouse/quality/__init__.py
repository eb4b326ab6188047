"""Data quality for the silver layer: profiling, validation, quality gates and consistency checks."""
