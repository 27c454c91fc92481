"""Traffic splitting, A/A tests and experiment evaluation."""
