"""Car price analysis and modeling."""
