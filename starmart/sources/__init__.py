"""Readers and writers: CSV dialect, landed text lines, the versioned table
store, catalog and JDBC sources."""
