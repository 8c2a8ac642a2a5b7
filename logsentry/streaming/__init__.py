"""Structured Streaming jobs.

Each job takes a Spark session, `data_dir`, `output_dir` and a trigger config. By default it
processes all available data, stops, and returns its table; a rerun with the same `output_dir`
resumes from the checkpoint. With a poll interval it keeps running. The `.sql` files express each
final table as a DuckDB query.
"""
