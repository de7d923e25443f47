"""I/O for input layers, result tables and intermediate tables."""
