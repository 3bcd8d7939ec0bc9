"""Structured Streaming jobs: feedback capture and incremental feed ingestion."""
