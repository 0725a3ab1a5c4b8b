"""Writers: catalog tables, CSV exports, JDBC, keyed records."""
