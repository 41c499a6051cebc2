"""Structured Streaming jobs: word counts, deduplicated totals, hourly
windows with late-data handling, and a stream-static lookup.

Every job keeps its progress in a checkpoint folder and writes each
micro-batch idempotently (snapshot or part numbered by the batch id), so a
restart after a stop neither loses nor doubles a record.
"""
