"""Structured Streaming jobs that update the warehouse as invoice lines and files arrive."""
