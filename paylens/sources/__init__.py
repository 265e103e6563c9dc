"""Readers and writers: survey tables, CSV files, landing lines, stored tables."""
