"""Build the LTE and 3G cell tables from the ten source tables."""
