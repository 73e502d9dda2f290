"""Domain-agnostic DataFrame operators: spatial joins, ranking and graph algorithms."""
