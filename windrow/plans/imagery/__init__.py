"""Jobs that process satellite images and radar volumes."""
