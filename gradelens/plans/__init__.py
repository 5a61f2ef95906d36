"""Jobs over a data directory: each takes ``(spark, data_dir)`` and returns a DataFrame.

``plans/sql`` holds DuckDB reference SQL for the jobs whose result can be stated
exactly; the tests compare each job with it.
"""
