"""Batch jobs that read and write catalog tables. Each is safe to rerun after a failure."""
