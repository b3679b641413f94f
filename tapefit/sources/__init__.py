"""Readers for the input tables and CSV files, and writers for all output types."""
