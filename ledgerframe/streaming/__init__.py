"""Structured Streaming jobs over folders of arriving files, checkpointed and restartable."""
