"""Preparation of language-model training text: cleaning, deduplication, scoring, mixing and packing.

Nothing else in the library depends on this subpackage.
"""
