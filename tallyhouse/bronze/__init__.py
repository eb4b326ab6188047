"""Bronze layer: CSV files ingested as string columns, with every input line accounted for."""
