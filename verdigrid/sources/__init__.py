"""Readers, parsers and writers for input tables, API responses, files and output tables."""
