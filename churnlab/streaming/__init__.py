"""Structured Streaming jobs over arriving score-log files."""
