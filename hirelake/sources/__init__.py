"""Readers and writers at the edges: landing tables, CSV exports, board feeds, sinks."""
