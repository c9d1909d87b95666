"""Structured Streaming jobs: parse, score and route input messages, ingest files."""
