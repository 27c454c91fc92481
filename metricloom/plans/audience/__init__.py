"""Audience size, retention and churn."""
