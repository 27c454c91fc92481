"""Metric series, anomaly detection and alerts."""
