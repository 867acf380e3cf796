"""Schema, loading, validation and maintenance for the six-table results warehouse."""
