"""Product analytics on Spark: reports, alerts, experiments, cohorts, funnels and price models."""

__version__ = "0.1.0"
