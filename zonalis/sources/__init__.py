"""Readers and writers for input tables, raw downloads, stored tables and named text files."""
