"""Batch jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write output also take `out_dir`. If it is omitted, they write to a temporary directory
that exists for the lifetime of the application.
"""
