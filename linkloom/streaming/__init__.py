"""Structured Streaming jobs over the edge feed. Each resumes after a restart without data loss or duplicates."""
