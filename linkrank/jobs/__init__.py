"""Batch jobs over a directory of Parquet tables.

Each job takes ``(spark, data_dir)`` and returns its result. Jobs that also write output accept an
``output_dir``, which defaults to a new directory under the session's checkpoint directory.
The ``*_sql`` modules provide equivalent DuckDB queries for independent validation.
"""
