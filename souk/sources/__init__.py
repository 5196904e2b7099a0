"""Readers and writers: stored tables, CSV and JSON files, versioned folders."""
