"""Batch jobs that publish or maintain tables. Each job is safe to rerun."""
