"""Readers: file scans with declared schemas, topics, JDBC and the catalog."""
