"""Readers and writers: declared-schema tables, delimited files and text sinks."""
