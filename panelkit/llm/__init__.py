"""Operators for preparing language-model training text: deduplication, filters, scans and mixing."""
