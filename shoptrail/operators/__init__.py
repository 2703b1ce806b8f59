"""Domain-agnostic DataFrame operators that handle skewed keys."""
