"""Scalable, skew-resistant primitives for joins, ranking, quantiles and shared storage."""
