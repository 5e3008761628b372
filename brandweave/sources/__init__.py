"""Readers and writers for input tables, CSV, JSON Lines, date-partitioned tables, versioned tables and JDBC."""
