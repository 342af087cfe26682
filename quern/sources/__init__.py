"""Readers and parsers for the line tables and text formats."""
