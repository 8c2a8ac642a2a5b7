"""Batch jobs, grouped by domain. Each reads its tables, applies operators and returns a DataFrame.

Every job takes `(spark, data_dir)`. Jobs that write output also take an `output_dir` and return the
rows they wrote. Each job has a `.sql` file of the same name containing an equivalent DuckDB query,
which the tests use as a reference implementation.
"""
