"""Readers of the extracts and of delivered files, and the writers of stored tables."""
