"""Ingest the configuration from its source and validate the raw tables."""
