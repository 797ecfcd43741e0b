"""Reusable DataFrame operators: keyed survivors, merges, checks, sketches, graphs."""
