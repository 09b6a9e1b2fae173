"""Structured Streaming jobs that incrementally update tables as reports and feed files arrive."""
