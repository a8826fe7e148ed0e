"""Reusable DataFrame operators: per-key reductions, deduplication, key
joins and ranked selections."""
