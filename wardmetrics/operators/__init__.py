"""Domain-agnostic DataFrame operators that stay parallel under any key skew."""
