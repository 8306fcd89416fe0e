"""Structured Streaming jobs: change rows are applied as they arrive, with checkpointed progress."""
