"""Structured Streaming jobs that score, explain and summarise rows as they arrive."""
