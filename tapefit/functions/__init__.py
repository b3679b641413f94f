"""Column expressions for parsing, naming, HTML extraction and daily time-series arithmetic."""
