"""Structured Streaming forms of the landing, layer and monitoring jobs."""
