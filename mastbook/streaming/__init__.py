"""Streaming jobs that incrementally update stored tables from dump lines or channel rows.

Each call processes the data that arrived since the last call with the same ``folder``, then returns
the stored result. Dumps may arrive months late, so there are no watermarks and late rows are never
dropped.
"""
