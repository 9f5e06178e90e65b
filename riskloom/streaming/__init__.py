"""Incremental jobs: Structured Streaming queries and merged deliveries."""
