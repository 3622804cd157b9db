"""Predefined queries that run the library's jobs on a directory of input tables.

Every query takes `(spark, data_dir)` and returns a DataFrame. Queries never modify `data_dir`;
those that need to write use a scratch warehouse in the cluster's shared directory.

If a query can be expressed in SQL, a `<QUERY>_SQL` constant follows the function. This reference SQL
runs on DuckDB against views named after the input tables, and the tests compare the two results.
"""
