"""Structured Streaming versions of the archive and its summaries."""
