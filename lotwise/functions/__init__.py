"""Column expressions shared by the operators: rates, dates, codes and statistics."""
