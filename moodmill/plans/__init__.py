"""Predefined queries over a data directory containing one ``<table>.parquet`` per input table.

Every query is a function ``(spark, data_dir) -> DataFrame``. Queries that run a job write its
outputs to the session's scratch space; call the job directly to persist them. Where a query can
be expressed in SQL, an adjacent ``*_SQL`` constant holds the DuckDB equivalent, and the tests
compare the two results.
"""
