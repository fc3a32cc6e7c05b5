"""Jobs that run ingestion and monitor its health."""
