"""Reusable relational operators: survivor dedup, top-k, mention matching, sentiment scoring, checks."""
