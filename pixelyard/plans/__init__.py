"""Batch jobs that connect operators to their sinks. Every job is safe to rerun."""
