"""Batch jobs that read edge files and write CSV. Each is an immutable set of options with a `run(spark)` method."""

__all__ = []
