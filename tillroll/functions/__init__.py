"""Column expressions for invoice line classification, exact arithmetic and timezone-naive dates."""
