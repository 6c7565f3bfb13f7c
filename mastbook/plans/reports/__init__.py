"""Site reports: address list, hardware check and drive-test list."""
