"""Denormalize relational tables into nested, search-ready documents and keep them in sync, using Spark."""

__version__ = "0.1.0"
