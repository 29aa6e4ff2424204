"""Data sources and sinks: CSV files, the data lake, catalog tables, databases and topics."""
