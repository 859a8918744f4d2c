"""Batch jobs that write to caller-supplied output paths."""
