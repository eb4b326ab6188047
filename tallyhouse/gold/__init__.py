"""Gold layer: BI marts and reports, each aggregating silver order lines into a small table."""
