"""Incremental survey cleaning: batch merges and Structured Streaming queries."""
