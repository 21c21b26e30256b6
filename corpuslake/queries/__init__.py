"""Predefined reports and trial runs over a folder of exported tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` contains a
``<table>.parquet`` for each table in :mod:`corpuslake.queries.inputs` and is never modified.
Queries that run a job use a fresh lakehouse in the session's checkpoint directory and return the
job's output from there.

Constants ending in ``_SQL`` are independent reference implementations in DuckDB SQL. The tests
compare each query's result with its reference.
"""
