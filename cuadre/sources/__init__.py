"""Readers and writers for workbooks, the landing folder, bronze, lookups and catalog tables."""
