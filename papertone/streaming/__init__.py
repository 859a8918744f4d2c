"""Structured Streaming jobs that incrementally update the store, the charts and the word cloud."""
