"""Streaming jobs that process incoming files.

Exports arrive months late and out of order, so no job uses a watermark or drops late data. Each
job resumes from its checkpoint and writes every micro-batch idempotently, which gives
exactly-once results.
"""
