"""Batch jobs that move trip data between storage systems. Each job is a function that a scheduler can call."""
