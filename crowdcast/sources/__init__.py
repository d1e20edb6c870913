"""Readers and writers: stored tables, documents, header CSV, versioned tables."""
