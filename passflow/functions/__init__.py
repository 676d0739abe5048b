"""Column expressions and lookup helpers shared by the operators."""
