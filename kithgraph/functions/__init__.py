"""Column expressions for delimited text, birth dates and report values."""
