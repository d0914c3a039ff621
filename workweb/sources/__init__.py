"""Sources and sinks: export tables and CSV files, versioned graph storage."""
