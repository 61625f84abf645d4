"""General DataFrame operators and data-quality checks."""
