"""Storage for job output, with atomic publishing so that partial writes are never visible."""
