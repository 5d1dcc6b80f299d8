"""Structured Streaming jobs and utilities to start, monitor and stop them."""
