"""Election-night tables updated incrementally with Structured Streaming."""
