"""Structured Streaming versions of the loads, with progress kept in checkpoints."""
