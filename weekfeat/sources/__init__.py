"""Readers and writers for raw files, typed tables, exports and batch-updated tables."""
