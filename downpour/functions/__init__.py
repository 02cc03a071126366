"""Column expressions: exact rounding, display text, keys, predicates and zone-free time."""
