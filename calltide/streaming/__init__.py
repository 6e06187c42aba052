"""Structured Streaming jobs that read from file sources. Each job returns its active queries."""
