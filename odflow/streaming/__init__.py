"""Structured Streaming jobs that keep flow tables current as survey rows arrive."""
