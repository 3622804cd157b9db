"""Data models derived from the raw tables, implemented as DataFrame transformations."""
