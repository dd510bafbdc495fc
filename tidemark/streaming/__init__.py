"""Structured Streaming jobs: continuous landing, routing and history refresh."""
