"""Analytical reports built on the star schema. All sums treat null as 0."""
