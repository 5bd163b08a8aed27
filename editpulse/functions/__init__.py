"""Column expressions for dates, text and geometry."""
