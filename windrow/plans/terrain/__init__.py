"""Jobs that process the elevation raster."""
