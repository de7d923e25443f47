"""Signal coverage: unified measurements, blank spot analysis and remediation planning."""
