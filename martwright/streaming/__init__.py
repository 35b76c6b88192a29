"""Structured Streaming jobs that keep marts and reports current as rows land."""
