"""Reports on subscriber presence per cell, area and map tile."""
