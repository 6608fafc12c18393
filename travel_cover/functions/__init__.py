"""Column expressions shared by the operators: exact money arithmetic, text
folding and strict parsing of typed-in request fields."""
