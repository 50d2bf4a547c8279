"""Readers of the raw feeds and the Parquet star-schema store."""
