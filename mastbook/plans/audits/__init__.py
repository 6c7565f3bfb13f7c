"""Audits of the cell tables: rows dropped by joins, naming errors and misconfigured settings."""
