"""Domain-independent DataFrame transforms that stay parallel under key skew."""
