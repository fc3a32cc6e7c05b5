"""Jobs that process container logs."""
