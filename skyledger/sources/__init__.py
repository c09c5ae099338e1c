"""Readers and writers for raw text directories, the ORC store, result tables and the catalog.

Writers are append-only: existing data is never deleted or overwritten.
"""
