"""Models fitted to silver order lines. Each trains only on data before its prediction period."""
