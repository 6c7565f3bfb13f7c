"""Models trained on the network configuration."""
