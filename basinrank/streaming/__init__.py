"""Structured Streaming entry points that update tables incrementally as new files arrive."""
