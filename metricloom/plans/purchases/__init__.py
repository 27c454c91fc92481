"""E-commerce analytics: orders, sales, buyer cohorts and RFM."""
