"""Readers and writers: export tables, CSV files and the versioned table store."""
