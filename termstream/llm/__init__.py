"""Operators for preparing training corpora: archives, filters, deduplication, scans and mixing."""
