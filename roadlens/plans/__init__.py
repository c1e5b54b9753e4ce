"""Whole jobs.  Each public job takes ``(spark, folder)``, where ``folder`` holds
the raw Parquet tables, and returns a DataFrame."""
