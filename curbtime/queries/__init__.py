"""Predefined queries over a data folder, each a function of ``(spark, data_dir)``.

The folder contains the tables in ``curbtime.schema.TABLES`` as ``<name>.parquet``. Queries that
also write results take an optional ``output`` folder, defaulting to a new one in the shared folder.
Each ``*_sql`` module defines the expected results of the corresponding query module in DuckDB SQL.
"""
