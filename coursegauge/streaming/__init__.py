"""Structured Streaming jobs that incrementally update the batch results as new files arrive."""
