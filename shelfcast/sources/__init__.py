"""Readers and writers: tables, the file contract, batch folders, staging and CSV."""
