"""Structured Streaming jobs for continuous loads."""
