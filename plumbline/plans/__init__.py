"""Batch jobs.

A job is a function ``job(spark, data_dir, ...)`` that returns a DataFrame. ``data_dir`` contains the input tables as
``<name>.parquet``. Jobs that write output also take ``out_dir``, which defaults to a new directory under the shared
checkpoint directory.
"""
