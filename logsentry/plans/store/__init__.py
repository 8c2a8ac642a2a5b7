"""Jobs that load, search and audit the stored logs."""
