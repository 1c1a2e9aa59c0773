"""Streaming jobs that process text lines and words."""
