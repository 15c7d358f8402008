"""Spark ML models trained on the raw historical data."""
