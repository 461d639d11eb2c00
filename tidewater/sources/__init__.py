"""Readers: lake tables, raw text files, relational sources and incremental loads."""
