"""Structured Streaming consumers. Each has its own checkpoint and can be restarted at any time."""
