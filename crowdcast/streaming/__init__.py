"""Structured Streaming jobs over arriving game rows and page fetches."""
