"""Reusable DataFrame operators: dedup, surrogate keys, merges and trends."""
