"""Structured Streaming jobs over topic-layout records."""
