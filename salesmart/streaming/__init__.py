"""Structured Streaming jobs that keep the star schema and its reports current as feeds arrive."""
