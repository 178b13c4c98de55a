"""Reusable relational operators: version choice, ordered sequences, integrity checks."""
