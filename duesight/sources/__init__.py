"""Raw feed schemas, and table readers and writers."""
