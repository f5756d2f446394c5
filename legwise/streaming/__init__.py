"""Structured Streaming jobs over leg-file lines landing in a folder."""
