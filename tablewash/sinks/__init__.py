"""Sink targets (directory, catalog database or JDBC database) and load strategies."""
