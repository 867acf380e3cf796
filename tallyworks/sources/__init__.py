"""Readers and writers for input tables, delivered files, exports, stored tables and JDBC."""
