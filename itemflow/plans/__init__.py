"""Skew-tolerant query plans that stay distributed when one key holds a large share of the rows."""
