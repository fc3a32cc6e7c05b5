"""Jobs that process forecast model fields."""
