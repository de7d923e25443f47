"""Road network reports."""
