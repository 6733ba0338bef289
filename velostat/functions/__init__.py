"""Column expressions shared by the operators: local time, JSON access, rounding."""
