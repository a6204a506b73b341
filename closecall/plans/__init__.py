"""Batch jobs and reports. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write accept an ``output`` directory, defaulting to a new one under the session's checkpoint
directory. Each ``*_sql`` module provides the DuckDB reference queries used to test its sibling module.
"""
