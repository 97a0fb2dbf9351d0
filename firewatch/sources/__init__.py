"""Readers and writers: landing JSON, stored Parquet tables and bookmarks."""
