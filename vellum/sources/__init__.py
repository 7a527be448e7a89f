"""Readers and writers: landing extracts, the snapshot warehouse, and document files."""
