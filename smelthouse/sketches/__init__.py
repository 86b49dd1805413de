"""Approximate aggregations using fixed-size sketches, for cases where exact results would need a large shuffle."""
