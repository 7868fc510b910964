"""Structured Streaming jobs: the corpus kept up to date as lines, records and listing rows arrive."""
