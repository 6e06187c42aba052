"""Data sources and sinks: catalog tables, merges, delivered files and synthetic data."""
