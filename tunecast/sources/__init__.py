"""Readers and writers: typed scans of the raw tables, text parsers and sinks."""
