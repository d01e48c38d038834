"""Writers: CSV exports, JDBC databases and warehouse tables."""
