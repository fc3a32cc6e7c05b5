"""Jobs that process ground-station reports."""
