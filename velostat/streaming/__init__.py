"""Structured Streaming forms of the continuous jobs.

Every stream reads landed Parquet files with a declared schema, keeps its
progress in a checkpoint under the cluster's shared folder and writes with
an idempotent sink, so a stop, restart or replayed micro-batch never loses
or doubles a row.
"""
