"""Readers and writers: typed tables, raw text exports, CSV recordings."""
