"""Shared utilities for corpus operators: task-side array helpers and query patterns for skewed corpora."""
