"""Structured Streaming versions of the ingest jobs.

Streams append what arrives to Parquet tables with Spark's own exactly-once file sink;
readers apply the batch rules (highest seq, newest file, latest export) to all of it.
"""
