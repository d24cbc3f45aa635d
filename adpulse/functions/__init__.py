"""Column expressions: parsers for landing text and shared derivations."""
