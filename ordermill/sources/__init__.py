"""Readers: table folders, CSV, JDBC databases and warehouse tables."""
