"""Sources and sinks: tables, CSV files and message topics."""
