"""Column expressions and scalar rules shared by the operators."""
