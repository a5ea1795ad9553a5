"""Structured Streaming jobs over a landing folder of bronze files."""
