"""Structured Streaming jobs."""

from genolake.streaming.arrivals import arrivals_query, process_arrivals

__all__ = ["arrivals_query", "process_arrivals"]
