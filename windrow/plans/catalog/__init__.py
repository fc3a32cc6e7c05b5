"""Jobs that process the mirrors' file listing."""
