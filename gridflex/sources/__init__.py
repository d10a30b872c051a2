"""Readers and intake of the landed tables, and the run writer."""
