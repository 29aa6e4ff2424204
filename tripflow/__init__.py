"""Ingestion, modeling, data quality, reporting and streaming for taxi and for-hire trip records on Apache Spark."""
