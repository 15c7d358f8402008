"""Staging, intermediate and mart models for both venues, with their data quality checks."""
