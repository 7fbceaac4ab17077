"""Data quality checks for each sales pipeline stage: orders, log, CDC feed, topic and staging."""
