"""Jobs that process web requests."""
