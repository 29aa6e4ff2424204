"""Machine learning models trained on trip data: tariffs, durations, tips, demand and anomalies."""
