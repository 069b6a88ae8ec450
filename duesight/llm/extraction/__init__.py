"""Main-text extraction from HTML by gradient-boosted trees over DOM nodes. :mod:`.extractor` is the entry point."""
