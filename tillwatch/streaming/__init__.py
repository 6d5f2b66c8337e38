"""Structured Streaming jobs. Each takes a source and directory paths and returns the started StreamingQuery."""
