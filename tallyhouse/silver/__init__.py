"""Silver layer: typed order lines enriched with a return flag and the regional manager."""
