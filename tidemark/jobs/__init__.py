"""Batch jobs that maintain persisted tables. Every job is safe to interrupt at any point and rerun."""
