"""Batch jobs that read their inputs, write their output tables and return a run summary."""
