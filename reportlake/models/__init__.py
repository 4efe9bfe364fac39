"""Models trained on the reports. Each is evaluated on held-out data."""
