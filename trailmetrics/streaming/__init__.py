"""Structured Streaming jobs: rating extraction, bounded recent lists, call and beacon ingest,
and the online recommender.

Every job takes a streaming DataFrame with the raw columns, so a Kafka source
and a file source are interchangeable.  Sinks are idempotent per micro-batch:
a batch writes into a folder named by its batch id (a replay overwrites it) or
anti-joins against what is already stored, and progress lives in the
checkpoint folder, so a restart resumes without loss or duplicates.
"""
