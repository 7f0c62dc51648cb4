"""Incremental versions of the sequence and count jobs on Structured Streaming."""
