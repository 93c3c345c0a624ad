"""Structured Streaming jobs over readings with checkpointed state."""
