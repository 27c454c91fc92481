"""Daily reports and core feed and messenger metrics."""
