"""Structured Streaming versions of the filing-feed and sentiment jobs."""
