"""Structured Streaming jobs: continuous price updates, dead letters, keyed state and snapshots."""
