"""Structured Streaming jobs: the same ingest and monitoring work as the batch jobs,
run incrementally over files as they land, with checkpoints so a stopped job resumes
without losing or double-counting rows.

Every job writes each attempt at a micro-batch to a folder of its own, and readers keep
one attempt per batch.  A micro-batch replayed after a failure so never counts twice, and
the final tables are read back with ordinary batch queries.
"""
