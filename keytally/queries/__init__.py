"""Predefined queries over a directory of tables, as described in `keytally.sources.tables`.

Each query is a function `(spark, tables) -> DataFrame`. Queries that run a job write its output to
the shared scratch directory. The `*_SQL` constant next to each query is the equivalent DuckDB SQL;
the tests check that both return the same result.
"""
