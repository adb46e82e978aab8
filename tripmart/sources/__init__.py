"""Sources and sinks: monthly trip files, source tables, CSV, JDBC and layer tables."""
