"""Structured Streaming jobs that keep reports current from the change feed."""
