"""Batch jobs that read from a database, write their results back and are safe to rerun."""
