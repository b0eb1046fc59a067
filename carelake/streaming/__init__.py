"""Structured Streaming jobs that process each delivery exactly once and resume from checkpoints."""
