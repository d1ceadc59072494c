"""Readers and writers for input tables, export files, job output and the run store."""
