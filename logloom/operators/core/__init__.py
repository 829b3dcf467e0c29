"""Core relational operators that handle data skew."""
