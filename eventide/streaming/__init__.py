"""Structured Streaming session and window jobs with restartable side outputs."""
