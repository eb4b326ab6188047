"""Customer analytics. A single guest account can heavily skew the data and is counted in full."""
