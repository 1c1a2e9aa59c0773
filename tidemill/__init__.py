"""Micro-batch analytics for text, log and sensor streams on Spark Structured Streaming."""

from tidemill.session import build_session
from tidemill.storage import Location, scratch_folder

__all__ = ["Location", "build_session", "scratch_folder"]
