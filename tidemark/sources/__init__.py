"""Readers of stored tables, change topics and exported event files."""
