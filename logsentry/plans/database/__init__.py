"""Batch jobs for the database log."""
