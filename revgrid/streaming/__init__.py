"""Structured Streaming versions of the build and the order-line checks."""
