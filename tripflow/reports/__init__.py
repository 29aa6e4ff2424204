"""Analytical reports on trips, revenue, demand, travel times and bases."""
