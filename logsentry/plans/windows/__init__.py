"""Jobs that process Windows events."""
