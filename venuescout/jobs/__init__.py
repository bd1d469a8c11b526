"""Batch jobs that write tables and publish files."""
