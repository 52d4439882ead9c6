"""Structured Streaming jobs that keep curated and aggregate tables current."""
