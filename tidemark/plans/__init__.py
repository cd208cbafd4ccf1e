"""Predefined queries. Each takes a session and a directory of the logs in `sources.tables`, and returns a DataFrame.

A query that runs a job gives it a new directory under `spark.checkpoint.dir` and returns the output written there;
streaming jobs run until all available input is processed. Each module has a `<module>_sql` counterpart with reference
DuckDB SQL, which the tests compare the query results against.
"""
