"""Data quality checks for models, and audits of raw trips and source files."""
