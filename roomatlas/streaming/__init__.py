"""Structured Streaming jobs: live counts and continuous application of changes and forms."""
