"""Restartable Structured Streaming versions of the feed jobs and monitoring metrics."""
