"""Structured Streaming jobs that keep the daily tables current as event files arrive."""
