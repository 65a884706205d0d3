"""Structured Streaming jobs: request scoring, event ingest and feature refresh."""
