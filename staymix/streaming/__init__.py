"""Streaming jobs.

Each ``start_*`` function returns the running query. Every job can be stopped at any point and resumed from its
checkpoint, and replaying a micro-batch doesn't duplicate rows. The companion function that takes ``(spark, data_dir)``
replays a data folder through the job and returns the result.
"""
