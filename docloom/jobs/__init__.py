"""Batch jobs that keep a stored target, snapshot or search index up to date."""
