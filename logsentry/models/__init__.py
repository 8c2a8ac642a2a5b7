"""Detectors and their underlying models: stored, rule-based and trained."""
