"""Jobs that serve user requests."""
