"""Data quality checks for source defects, the effects of cleaning, and issues that remain in gold."""
