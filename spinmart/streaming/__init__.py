"""Structured Streaming jobs. Each processes available input, stops, and resumes from a checkpoint.

Late data is never dropped, so no job sets a watermark. Small state (per hour or per user) is kept
in Spark's state store. State that would span the whole log is kept in Parquet partitioned by event
date, and each batch reads only the affected partitions.
"""
