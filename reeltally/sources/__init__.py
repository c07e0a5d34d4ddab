"""Readers for typed tables and text files, and parsers that convert text lines to typed rows."""
