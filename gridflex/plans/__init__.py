"""End-to-end jobs: each reads a table folder and composes the operators."""
