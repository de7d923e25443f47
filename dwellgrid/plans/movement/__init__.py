"""Reports on hourly subscriber movement between grid cells."""
