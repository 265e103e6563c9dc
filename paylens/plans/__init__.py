"""Whole jobs: each reads a folder of survey tables and returns a DataFrame."""
