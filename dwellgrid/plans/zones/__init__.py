"""Reports on study zones: venues, corridors and regions defined independently of the grid."""
