"""Structured Streaming versions of the daily jobs.

Each stream checkpoints its progress, applies every micro-batch with an
idempotent merge (replaying a batch after a restart changes nothing), and
replaces its output table atomically per batch.
"""
