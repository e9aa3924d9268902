"""Structured Streaming jobs that maintain tables incrementally.

Rows can arrive days late or be redelivered after any delay, and each must be counted exactly once.
These jobs use no watermark because it would drop late rows. Spark's state store holds only state bounded
by the number of keys; state that grows with the log is stored in tables that each batch reads by range.
"""
