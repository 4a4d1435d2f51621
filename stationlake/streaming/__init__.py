"""Structured Streaming versions of the staging load, monthly model and late-row alerts."""
