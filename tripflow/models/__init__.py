"""Warehouse models: staging views, the zone dimension, fact tables and monthly revenue."""
