"""Table schemas, scans and the shared storage root for written tables."""
