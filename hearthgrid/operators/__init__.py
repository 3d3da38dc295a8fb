"""Reusable DataFrame transformations, independent of storage paths, table names and any specific city."""
