"""Sources and sinks: table files, catalogs, extracts, JSON codec and JDBC."""
