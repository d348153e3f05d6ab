"""Structured Streaming jobs. Late rows are never dropped, and restarts neither lose nor duplicate rows."""
