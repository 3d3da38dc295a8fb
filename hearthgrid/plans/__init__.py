"""Jobs and queries, grouped by domain.

A job takes DataFrames, a warehouse or directories, and is the entry point for a scheduler. A query takes
`(spark, data_dir)` and returns a DataFrame; any job it runs uses a fresh scratch directory. Each query has a .sql
file of the same name with a reference implementation in plain DuckDB SQL, and the tests compare their results.
"""
