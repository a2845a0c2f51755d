"""Column expressions shared by the operators: months, measures and validity intervals."""
