"""Batch jobs that write their results to storage.

Each job takes a session, an input directory and an output directory, and returns a DataFrame over
its stored output. The output directory defaults to a new one under ``spark.checkpoint.dir``.
"""
