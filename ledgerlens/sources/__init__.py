"""Declared schemas, readers, writers and loads."""
