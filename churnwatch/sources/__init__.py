"""Readers and writers: raw extracts, feature tables, reports, model store, run log."""
