"""Structured Streaming jobs over landed extract lines."""
