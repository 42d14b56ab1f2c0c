"""Structured Streaming jobs.

Each job reads a table as a file stream, processes all available files and returns its result table.
Rerunning with the same `output_dir` resumes the stream and processes only new files.
"""
