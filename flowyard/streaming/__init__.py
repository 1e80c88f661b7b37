"""Structured Streaming jobs with watermarks, checkpoints and idempotent sinks."""
