"""Structured Streaming jobs: stored inputs read as file streams, restartable from a checkpoint."""
