"""Customer and product version history, and change detection between refreshes."""
