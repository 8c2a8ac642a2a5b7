"""Readers for logs and lookup lists, and writers for result tables."""
