"""Runnable jobs: each reads an input directory, applies operators and returns its result.

Jobs that persist tables also take an ``output_dir``. If omitted, they write to a temporary
directory that exists for the lifetime of the Spark application. The ``*_sql`` modules contain
equivalent DuckDB queries, which the tests use as an independent reference.
"""
