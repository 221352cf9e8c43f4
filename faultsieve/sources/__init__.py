"""Readers and writers for input tables, text formats and job output directories."""
