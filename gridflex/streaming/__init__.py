"""Structured Streaming intake of plans and market feeds."""
