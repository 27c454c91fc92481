"""ETL jobs that prepare, validate and publish the dashboard tables."""
