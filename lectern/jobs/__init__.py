"""Runnable jobs: each takes a session and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame.

Jobs with side effects (snapshots, bronze, versioned curated tables) write to
a fresh warehouse under the session's checkpoint folder unless one is passed,
and return what they wrote, read back.
"""
