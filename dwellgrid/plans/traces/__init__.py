"""Reports on the ping feed and on each subscriber's trace."""
