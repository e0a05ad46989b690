"""Structured Streaming jobs: the page ingest, the current-catalog upsert,
event-time windows over the watched games and incremental reports.

Each job runs with a checkpoint folder, so stopping and restarting it
continues where it stopped without losing or repeating input.
"""
