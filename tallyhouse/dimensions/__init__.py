"""Dimensions derived from the order lines: current records, histories and the star schema."""
