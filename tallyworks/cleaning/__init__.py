"""Clean polling-station rows from either source layout and aggregate them into district results."""
