"""Entry points that build each table and report from the raw exports: `query(spark, source)`.

A query reads only the tables and columns it needs. Each module has a `_sql` counterpart with an
independent reference implementation in DuckDB SQL; the tests compare their results.
"""
