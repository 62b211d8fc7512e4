"""Persisted results that are updated incrementally instead of recomputed. All updates are idempotent."""
