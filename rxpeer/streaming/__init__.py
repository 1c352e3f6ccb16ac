"""Structured Streaming jobs: loading release lines and keeping a measure current."""
