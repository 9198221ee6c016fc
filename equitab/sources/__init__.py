"""Sources and sinks: raw tables, configuration tables, CSV scans and versioned outputs."""
