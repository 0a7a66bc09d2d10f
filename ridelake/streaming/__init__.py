"""Structured Streaming jobs: checkpointed, restartable, exactly-once into their sinks."""
