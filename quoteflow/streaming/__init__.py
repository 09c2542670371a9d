"""Structured Streaming jobs with checkpoints and exactly-once micro-batch writes."""
