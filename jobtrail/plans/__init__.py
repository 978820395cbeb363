"""Whole queries and jobs over a folder of input tables (``<folder>/<table>.parquet``)."""
