"""Structured Streaming versions of the order flows."""
