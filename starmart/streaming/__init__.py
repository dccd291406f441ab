"""Structured Streaming jobs over log deliveries."""
