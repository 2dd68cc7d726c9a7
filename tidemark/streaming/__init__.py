"""Structured Streaming jobs over landing folders, with current-state tables as outputs."""
