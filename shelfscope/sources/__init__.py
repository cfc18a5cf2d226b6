"""Readers and writers for raw directories, library tables, exports and updatable stores."""
