"""Continuous loading of arriving batch folders with Structured Streaming."""
