"""Diff planned configurations against the actual one and apply them to stored tables."""
