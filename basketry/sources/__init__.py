"""Readers and writers: pair files as text, JSON records, headed pair files."""
