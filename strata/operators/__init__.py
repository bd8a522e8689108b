"""Domain-agnostic DataFrame operators, parameterized by columns and rules."""
