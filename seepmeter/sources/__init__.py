"""Readers and writers for Parquet, CSV, raw deliveries and tables maintained by change feeds."""
