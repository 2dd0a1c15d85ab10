"""Readers for raw records and writers for tables. All storage I/O goes through this package."""
