"""Operators that prepare a training corpus: deduplication, filtering, personal data, packing, pages and archives."""
