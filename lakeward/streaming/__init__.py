"""Structured Streaming jobs: arriving files to the raw and curated layers, with durable progress."""
