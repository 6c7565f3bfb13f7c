"""Inventory reports on deployed sites, spectrum and hardware."""
