"""Column expressions for parsing, date handling and exact arithmetic."""
