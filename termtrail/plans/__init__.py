"""Predefined reports: functions of ``(spark, data_dir)`` that run operators on named tables.

Where a report can be expressed in SQL, a constant next to its function holds a DuckDB reference
query. It defines the expected result without regard to scale, and tests check reports against it.
"""
