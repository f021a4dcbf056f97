"""Table scans, CSV scans and sinks, and JSON feed payload flattening."""
