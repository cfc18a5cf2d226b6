"""Join, ranking and checkpoint patterns that are robust to data skew."""
