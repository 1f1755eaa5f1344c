"""Named queries, each a function that takes ``(spark, data_dir)``.

``data_dir`` points to an extract or a warehouse and is never modified. Queries for jobs and streams are
dry runs: they run the job in a scratch warehouse and return its published output.

Each ``*_SQL`` constant is a reference implementation in DuckDB SQL, written for clarity rather than scale.
The tests compare each query's result with its reference SQL.
"""
