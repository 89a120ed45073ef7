"""Structured Streaming jobs: ingestion of dropped files, stream scoring, rolling metrics.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes
where it left off; sinks are either Spark's exactly-once file sink or
`foreachBatch` writers that are idempotent per batch id.
"""
