"""Predefined pipelines over a folder of contact centre tables.

Each is a function of ``(spark, folder)`` that wires tables to jobs and operators and returns the
result. Each pipeline writes any output to its own schema in the shared folder.
"""
