"""Structured Streaming versions of the row-wise cleaning, the running quality
counts and the newest-version-per-key table."""
