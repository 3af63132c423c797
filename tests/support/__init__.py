"""Test data builders, pure-Python reference parsers and row comparison helpers."""
