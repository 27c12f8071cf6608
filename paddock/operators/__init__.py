"""Reusable DataFrame operators: keyed changes, ranking, storage and history."""
