"""Sources and sinks: tables, catalog text, seed files, exports and JDBC."""
