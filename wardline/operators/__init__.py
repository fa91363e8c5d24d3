"""Reusable relational building blocks: roster resolution, keys, lines, checks."""
