"""Column expressions shared by many operators."""
