"""Readers for delivered files and tables, and writers for results."""
