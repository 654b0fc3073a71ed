"""Predefined queries over a folder of tables.

Every query is a function ``(spark, data_dir) -> DataFrame``. Queries that write files use the ``output`` folder,
which defaults to a new folder under ``spark.checkpoint.dir``. A module ``x_sql`` provides independent DuckDB SQL
reference implementations of the queries in ``x`` to test them against.
"""
