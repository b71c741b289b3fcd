"""Batch jobs that read the shop's tables and persist their results."""
