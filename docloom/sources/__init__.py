"""Catalog readers for Parquet files and relational databases."""
