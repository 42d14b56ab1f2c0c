"""Batch jobs.

Each job is a function of `(spark, data_dir)` that reads input tables, composes operators and returns a DataFrame.
Dates and settings are keyword arguments. Jobs that accept `output_dir` also write tables, exports, models and
reports there; see `holdfast.sources.workspace`.
"""
