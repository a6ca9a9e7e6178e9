"""Structured Streaming jobs. All can be stopped at any time and restarted with the same folder."""
