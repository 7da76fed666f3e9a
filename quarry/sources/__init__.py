"""Readers and writers: declared schemas, tables, CSV, JSON and text."""
