"""Batch jobs and reports.

Each module provides up to three layers: a DataFrame transformation, a job that takes paths and writes its result,
and a ``(spark, data_dir)`` entry point that runs it on a data directory. The ``.sql`` file named after the entry
point is an independent reference implementation used by the tests.
"""
