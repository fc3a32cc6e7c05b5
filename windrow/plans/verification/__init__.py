"""Jobs that fuse data sources and verify forecasts against observations."""
